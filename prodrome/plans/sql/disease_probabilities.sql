-- uses: cases.validate, probabilities
SELECT id AS patient_id, model_name, disease, rounded AS probability FROM probabilities
