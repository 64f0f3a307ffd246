-- uses: entries
SELECT patient_id, diagnosis, score IS NOT NULL AS is_listed,
       coalesce(score, 1e-7) / nullif(sum(coalesce(score, 1e-7)) OVER (PARTITION BY patient_id), 0) AS actual_share
FROM (SELECT patient_id, unnest((SELECT list(condition_name) FROM condition_catalog)) AS diagnosis FROM patients)
LEFT JOIN entries USING (patient_id, diagnosis)
