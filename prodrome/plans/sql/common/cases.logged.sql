-- uses: patient_cases, finding_lists
SELECT p.id, pathology, age, sex, coalesce(l.found, []) AS found
FROM patient_cases p LEFT JOIN finding_lists l ON source = 'log' AND l.id = p.id
WHERE p.id IN (SELECT patient_id FROM questionnaire_log)
