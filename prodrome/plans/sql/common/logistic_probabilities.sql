-- uses: linear_terms
SELECT id, model_name, disease, 1 / (1 + exp(-sum(weight * feature_value))) AS probability
FROM linear_terms
WHERE model_name = 'logistic_regression'
GROUP BY id, model_name, disease
