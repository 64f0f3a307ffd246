-- uses: actual
WITH sizes AS (SELECT patient_id, count(*) AS n_actual FROM actual GROUP BY patient_id),
lists AS (
    SELECT patient_id, run_name, list(diagnosis ORDER BY predicted_share DESC, diagnosis) AS diagnoses
    FROM predicted GROUP BY patient_id, run_name
),
ranks AS (
    SELECT patient_id, run_name,
           (rank() OVER by_actual + count(*) OVER by_actual) / 2 AS x,
           (rank() OVER by_predicted + count(*) OVER by_predicted) / 2 AS y
    FROM predicted JOIN actual USING (patient_id, diagnosis)
    WINDOW by_actual AS (PARTITION BY patient_id, run_name ORDER BY actual_share),
           by_predicted AS (PARTITION BY patient_id, run_name ORDER BY predicted_share)
),
overlap AS (
    SELECT patient_id, run_name, count(*) AS n_shared,
           CASE WHEN count(*) = 1 THEN 1 WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS spearman
    FROM ranks GROUP BY patient_id, run_name
)
SELECT patient_id, run_name, pathology, if(diagnoses[1] = pathology, 1, 0) AS gtpa1,
       if(list_contains(diagnoses, pathology), 1, 0) AS gtpa, coalesce(n_shared, 0) / n_actual AS ddr,
       coalesce(n_shared, 0) / len(diagnoses) AS ddp, spearman
FROM evaluated LEFT JOIN sizes USING (patient_id)
LEFT JOIN lists USING (patient_id, run_name) LEFT JOIN overlap USING (patient_id, run_name)
