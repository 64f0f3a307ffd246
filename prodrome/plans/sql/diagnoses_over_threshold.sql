-- uses: saved_probabilities
SELECT *, CAST(rank() OVER (own ORDER BY probability DESC) AS INT) AS min_rank,
       row_number() OVER (own ORDER BY probability DESC, disease) = 1 AS is_chosen
FROM saved_probabilities
WHERE probability >= 0.5
WINDOW own AS (PARTITION BY patient_id, model_name, run_name)
