-- uses: findings
SELECT evidence, token, count(*) AS n_patients,
       CAST(row_number() OVER (PARTITION BY evidence ORDER BY count(*) DESC, token) AS INT) AS place
FROM findings JOIN patients ON source = 'patient' AND id = patient_id
WHERE data_split = 'train' AND evidence IN ('E_55', 'E_57', 'E_133', 'E_152')
GROUP BY evidence, token
QUALIFY place <= 10
