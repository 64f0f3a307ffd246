-- uses: cases.all, leaders
SELECT id AS patient_id, coalesce(diagnosis, 'NA') AS diagnosis, best_probability, severity
FROM cases LEFT JOIN (SELECT * FROM leaders WHERE model_name = 'random_forest') USING (id)
LEFT JOIN condition_catalog ON condition_name = diagnosis
