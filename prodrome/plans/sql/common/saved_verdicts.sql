-- uses: saved_probabilities, scope_diseases
SELECT patient_id, model_name, run_name, pathology, coalesce(s.disease, 'NA') AS label, best.disease, probability,
       if(probability >= 0.5, best.disease, 'NA') AS diagnosis
FROM saved_scores LEFT JOIN (
    SELECT * FROM saved_probabilities
    QUALIFY row_number() OVER (PARTITION BY patient_id, model_name, run_name ORDER BY probability DESC, disease) = 1
) best USING (patient_id, model_name, run_name)
LEFT JOIN scope_diseases s ON s.disease = pathology
