-- uses: finding_lists
SELECT patient_id AS id, data_split, pathology, initial_evidence, CAST(coalesce(age, 0) AS DOUBLE) AS age,
       CAST(sex IS NOT DISTINCT FROM 'M' AS INT) AS sex, coalesce(found, []) AS found,
       coalesce(found_binary, []) AS found_binary
FROM patients LEFT JOIN finding_lists ON source = 'patient' AND id = patient_id
