-- uses: probabilities
-- The likeliest disease of each case and family.
SELECT *, if(best_probability >= 0.5, disease, 'NA') AS diagnosis
FROM (
    SELECT id, model_name, min({key: -rounded, name: disease}).name AS disease, max(rounded) AS best_probability
    FROM probabilities
    GROUP BY id, model_name
)
