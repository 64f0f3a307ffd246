-- uses: patient_cases, binary_codes, scope_diseases
SELECT patient_id, p.data_split, p.age, CASE p.sex WHEN 'F' THEN 0 WHEN 'M' THEN 1 END AS sex_code,
       CAST(len(codes) AS INT) AS n_codes,
       list_transform(found_binary, lambda code: list_position(codes, code) - 1) AS present,
       coalesce(disease, '') AS label
FROM (SELECT *, (SELECT coalesce(list(evidence ORDER BY evidence), []) FROM binary_codes) AS codes FROM patients) p
JOIN patient_cases ON id = patient_id
LEFT JOIN scope_diseases ON disease = p.pathology
