-- uses: cases.validate, predicted_shares
SELECT id AS patient_id, diagnosis, predicted_share FROM predicted_shares
