-- uses: cases.prototypes, predicted_shares
SELECT patient_id, id AS edit_id, coalesce(differential, []) AS differential, top_share
FROM cases LEFT JOIN (
    SELECT id, list(diagnosis ORDER BY predicted_share DESC, diagnosis) AS differential,
           max(predicted_share) AS top_share
    FROM predicted_shares WHERE predicted_share >= 0.01 GROUP BY id
) USING (id)
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY edited_at DESC, id DESC) = 1
