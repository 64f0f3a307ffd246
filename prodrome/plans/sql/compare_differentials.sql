-- uses: evaluated.saved, predicted.saved, actual
SELECT patient_id, diagnosis, actual_share, predicted_share,
       CASE WHEN actual_share IS NULL THEN 'predicted'
           WHEN predicted_share IS NULL THEN 'actual' ELSE 'both' END AS found_in,
       c.severity, diagnosis IS NOT DISTINCT FROM pathology AS is_pathology
FROM actual FULL JOIN (SELECT * FROM predicted WHERE run_name = 'full') USING (patient_id, diagnosis)
JOIN (SELECT * FROM evaluated WHERE run_name = 'full') USING (patient_id)
LEFT JOIN condition_catalog c ON condition_name = diagnosis
