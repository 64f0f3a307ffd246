-- uses: logged_interviews
SELECT patient_id, CAST(len(found) AS INT) AS n_true, CAST(len(confirmed) AS INT) AS n_confirmed, hit_rate, missed
FROM logged_interviews
