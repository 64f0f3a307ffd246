SELECT data_split, row_number() OVER (PARTITION BY data_split ORDER BY patient_id) AS patient_no,
    ((patient_no - 1) // 100000 + 1)::INTEGER AS batch_no, age::DOUBLE AS age, sex, pathology, evidences,
    initial_evidence, differential_diagnosis
FROM patients
