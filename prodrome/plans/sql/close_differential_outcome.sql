-- uses: actual_shares
SELECT patient_id, diagnosis, is_listed, actual_share FROM actual_shares
