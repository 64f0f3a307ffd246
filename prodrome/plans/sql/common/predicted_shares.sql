-- uses: linear_terms
SELECT id, disease AS diagnosis, sum(weight * feature_value) AS predicted_share
FROM linear_terms
WHERE model_name = 'composition'
GROUP BY id, disease
