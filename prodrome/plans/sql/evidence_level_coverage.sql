-- uses: levels, findings
SELECT token, evidence, value AS evidence_value, is_default, count(*) FILTER (data_split = 'train') AS n_train,
       count(*) FILTER (data_split = 'validate') AS n_validate, count(*) FILTER (data_split = 'test') AS n_test,
       n_train = 0 AND n_validate + n_test > 0 AS unseen_in_train
FROM levels
LEFT JOIN (SELECT token, data_split FROM findings JOIN patients ON source = 'patient' AND id = patient_id) USING (token)
GROUP BY token, evidence, value, is_default
