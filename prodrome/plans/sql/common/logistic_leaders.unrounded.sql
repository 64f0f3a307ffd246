-- uses: logistic_probabilities, scope_diseases
SELECT id, model_name, disease, probability
FROM logistic_probabilities JOIN scope_diseases USING (disease)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY probability DESC, disease) = 1
