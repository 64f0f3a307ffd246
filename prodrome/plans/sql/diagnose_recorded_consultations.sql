-- uses: cases.recorded, logistic_probabilities, scope_diseases
SELECT id AS consultation_id, CAST(n_asked AS INT) AS n_asked, CAST(len(found) AS INT) AS n_confirmed,
       if(rounded >= 0.5, disease, 'NA') AS diagnosis, rounded AS best_probability
FROM cases LEFT JOIN (
    SELECT id, disease, round_even(probability * 100, 0) / 100 AS rounded
    FROM logistic_probabilities JOIN scope_diseases USING (disease)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY rounded DESC, disease) = 1
) USING (id)
