SELECT row_number() OVER (ORDER BY edit_id NULLS LAST, patient_id) AS row_no, edit_id, patient_id, data_split, age, sex,
       pathology, evidences, initial_evidence, differential_diagnosis
FROM (
    SELECT DISTINCT * FROM prototype_edits
    UNION ALL BY NAME
    (SELECT * FROM patients WHERE data_split = 'validate' ORDER BY patient_id LIMIT 99)
)
