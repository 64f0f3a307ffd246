-- uses: patient_cases, binary_codes
SELECT evidence, pathology, count(*) AS n_patients, count(*) FILTER (list_contains(found, evidence)) AS n_with,
       n_with / n_patients AS rate
FROM patient_cases, binary_codes
WHERE data_split = 'train' AND pathology IN (SELECT condition_name FROM condition_catalog)
GROUP BY evidence, pathology
