-- uses: evaluated.saved, saved_shares, actual
WITH recalls AS (
    SELECT patient_id, count(predicted_share) / count(*) AS ddr,
           list(diagnosis ORDER BY diagnosis) FILTER (predicted_share IS NULL) AS left_out,
           count(*) FILTER (predicted_share IS NULL AND c.severity <= 2) AS n_severe
    FROM actual
    LEFT JOIN (SELECT * FROM saved_shares WHERE run_name = 'full' AND predicted_share >= 0.01)
        USING (patient_id, diagnosis)
    JOIN condition_catalog c ON condition_name = diagnosis
    GROUP BY patient_id
)
SELECT patient_id, row_number() OVER (ORDER BY ddr NULLS LAST, patient_id) AS place, ddr,
       coalesce(left_out, []) AS left_out, CAST(coalesce(n_severe, 0) AS INT) AS n_severe_left_out
FROM evaluated LEFT JOIN recalls USING (patient_id)
WHERE run_name = 'full'
