-- uses: findings, frequent_values
SELECT id AS patient_id, evidence, data_type, value, is_scale, is_default,
       CASE WHEN evidence IN ('E_55', 'E_57', 'E_133', 'E_152') AND token NOT IN (SELECT token FROM frequent_values)
            THEN evidence || '_@_Others' ELSE token END AS token
FROM findings
WHERE source = 'patient'
