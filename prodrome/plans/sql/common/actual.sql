-- uses: actual_shares
SELECT patient_id, diagnosis, actual_share FROM actual_shares WHERE actual_share >= 0.01
