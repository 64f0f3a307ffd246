-- uses: tokens, findings
SELECT patient_id, CAST(coalesce(t.token_no, 0) AS INT) AS token_no, t.token,
       string_split(t.token, '_@_')[1] AS evidence,
       CASE WHEN contains(t.token, '_@_') THEN t.token[strpos(t.token, '_@_') + 3:]
           WHEN t.token IS NOT NULL THEN '1' END
           AS evidence_value,
       c.data_type, f.id IS NOT NULL AS is_finding
FROM patients
LEFT JOIN tokens t ON t.source = 'patient' AND t.id = patient_id
LEFT JOIN findings f ON f.source = 'patient' AND f.id = patient_id AND f.token_no = t.token_no
LEFT JOIN evidence_catalog c ON c.evidence = string_split(t.token, '_@_')[1]
