-- uses: leaders, tree_paths
WITH sizes AS (SELECT model_name, disease, count(DISTINCT tree_no) AS n_trees FROM model_trees GROUP BY ALL),
credits AS (
    SELECT id, model_name, disease, best_probability, feature, feature_value, sum(credit) / n_trees AS contribution
    FROM tree_paths JOIN leaders USING (id, model_name, disease) JOIN sizes USING (model_name, disease)
    WHERE model_name IN ('decision_tree', 'random_forest') AND best_probability >= 0.5 AND feature_value IS NOT NULL
    GROUP BY id, model_name, disease, best_probability, feature, feature_value, n_trees
)
SELECT id, model_name, feature, disease, best_probability AS probability,
       CAST(row_number() OVER (PARTITION BY id, model_name ORDER BY round(contribution, 12) DESC, feature) AS INT)
           AS place,
       coalesce(question_en, feature) AS question, feature_value, contribution
FROM credits LEFT JOIN evidence_catalog ON evidence = feature
WHERE round(contribution, 12) > 0
QUALIFY place <= 10
