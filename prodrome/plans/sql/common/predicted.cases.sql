-- uses: predicted_shares
SELECT id AS patient_id, '' AS run_name, diagnosis, predicted_share
FROM predicted_shares
WHERE predicted_share >= 0.01 AND NOT isnan(predicted_share)
