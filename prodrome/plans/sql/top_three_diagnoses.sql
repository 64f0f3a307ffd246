-- uses: cases.all, logistic_probabilities
SELECT id AS patient_id, CAST(row_number() OVER (PARTITION BY id ORDER BY probability DESC, disease) AS INT) AS place,
       disease, probability, disease IS NOT DISTINCT FROM pathology AS is_pathology
FROM logistic_probabilities JOIN cases USING (id)
WHERE probability >= 0.5
QUALIFY place <= 3
