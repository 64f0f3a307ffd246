-- uses: cases.prototypes, predicted_shares
SELECT id AS edit_id, diagnosis, patient_id,
       CAST(row_number() OVER (PARTITION BY id ORDER BY predicted_share DESC, diagnosis) AS INT) AS place,
       predicted_share
FROM predicted_shares JOIN cases USING (id)
WHERE predicted_share >= 0.01
