-- uses: cases.validate, path_support, logistic_leaders.unrounded, logistic_support
WITH reported AS (
    SELECT id, model_name, max(p) AS best_probability, list(disease ORDER BY p DESC, disease) FILTER (p >= 0.5) AS positives
    FROM (SELECT *, if(model_name = 'logistic_regression', probability, rounded) AS p FROM probabilities)
    WHERE model_name <> 'gradient_boost' GROUP BY ALL
), supported AS (
    SELECT id, model_name, list(feature ORDER BY place) AS features, list(question ORDER BY place) AS questions
    FROM (SELECT * FROM path_support UNION ALL SELECT * FROM logistic_support) GROUP BY ALL
)
SELECT id AS patient_id, model_name, coalesce(s.disease, 'NA') AS label, best_probability,
       coalesce(if(model_name = 'logistic_regression', positives[:3], positives), []) AS diagnoses,
       coalesce(features, []) AS features, coalesce(questions, []) AS questions
FROM reported JOIN cases USING (id) LEFT JOIN supported USING (id, model_name)
LEFT JOIN scope_diseases s ON s.disease = pathology
