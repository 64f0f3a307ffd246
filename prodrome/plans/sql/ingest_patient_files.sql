-- uses: delivered_lines
SELECT file_name, line_no, data_split,
       row_number() OVER (PARTITION BY data_split ORDER BY file_name, line_no) AS patient_no,
       CAST(age AS INT) AS age, sex, pathology, evidences, initial_evidence, differential_diagnosis
FROM delivered_lines
WHERE is_accepted
