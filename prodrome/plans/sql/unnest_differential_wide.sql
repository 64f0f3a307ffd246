-- uses: entries
SELECT patient_id, 'diag_' || diagnosis AS column_name, data_split, batch_no, score
FROM entries JOIN (
    SELECT patient_id, data_split,
           CAST((row_number() OVER (PARTITION BY data_split ORDER BY patient_id) - 1) // 100000 + 1 AS INT) AS batch_no
    FROM patients
) USING (patient_id)
WHERE diagnosis IN (SELECT condition_name FROM condition_catalog)
