-- uses: evaluated.saved, saved_shares, actual
WITH settings AS (SELECT *, CAST(unnest(range(6)) AS INT) AS severity_limit FROM evaluated),
sets AS (
    SELECT patient_id, run_name, severity_limit, count(*) FILTER (is_kept) AS n_kept,
           count(actual_share) FILTER (is_kept) AS n_shared, count(*) FILTER (is_kept AND diagnosis = pathology) AS hit
    FROM (
        SELECT *, predicted_share >= 0.01 OR (predicted_share >= 0.001 AND severity <= severity_limit) AS is_kept
        FROM settings LEFT JOIN saved_shares USING (patient_id, run_name) LEFT JOIN actual USING (patient_id, diagnosis)
    )
    GROUP BY patient_id, run_name, severity_limit
)
SELECT run_name, severity_limit, count(*) AS n_patients, avg(n_kept) AS mean_size, avg(hit) AS gtpa,
       avg(n_shared / n_actual) AS ddr, avg(n_shared / nullif(n_kept, 0)) AS ddp
FROM sets LEFT JOIN (SELECT patient_id, count(*) AS n_actual FROM actual GROUP BY patient_id) USING (patient_id)
GROUP BY run_name, severity_limit
