-- uses: cases.test, probabilities, scope_diseases
WITH stored AS (
    SELECT model_name, disease FROM model_weights WHERE model_name = 'logistic_regression'
    UNION SELECT model_name, disease FROM model_trees
),
calls AS (
    SELECT model_name, disease, disease IS NOT DISTINCT FROM pathology AS truly, probability > 0.5 AS is_called
    FROM probabilities JOIN cases USING (id)
)
SELECT model_name, disease, count(*) FILTER (truly AND is_called) AS tp,
       count(*) FILTER (NOT truly AND is_called) AS fp,
       count(*) FILTER (truly AND NOT is_called) AS fn, count(*) FILTER (NOT truly AND NOT is_called) AS tn,
       coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM stored JOIN scope_diseases USING (disease) LEFT JOIN calls USING (model_name, disease)
GROUP BY model_name, disease
