-- uses: predicted.saved
SELECT patient_id, run_name, diagnosis, predicted_share AS probability, severity, predicted_share < 0.01 AS by_override,
       CAST(row_number() OVER (PARTITION BY patient_id, run_name ORDER BY predicted_share DESC, diagnosis) AS INT)
           AS place
FROM predicted
