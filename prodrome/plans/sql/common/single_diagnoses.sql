-- uses: leaders, scope_diseases
SELECT id AS patient_id, model_name, CAST(len(found) AS INT) AS n_confirmed, coalesce(s.disease, '') AS label,
       if(diagnosis = 'NA', [], [diagnosis]) AS predicted_diagnosis, best_probability,
       diagnosis = coalesce(s.disease, 'NA') AS is_matched
FROM leaders JOIN cases USING (id) LEFT JOIN scope_diseases s ON s.disease = pathology
