-- uses: tree_splits
WITH gains AS (
    SELECT model_name, disease, tree_no, s.feature, (s.n_samples * s.impurity - children_mass) / root.n_samples AS gain,
           sum(gain) OVER (PARTITION BY model_name, disease, tree_no) AS tree_gain
    FROM tree_splits s JOIN model_trees root USING (model_name, disease, tree_no)
    WHERE root.node_no = 1
),
shares AS (
    SELECT model_name, disease, feature, sum(if(model_name = 'gradient_boost', gain, gain / tree_gain)) AS total,
           total / sum(total) OVER (PARTITION BY model_name, disease) AS importance
    FROM gains
    WHERE model_name = 'gradient_boost' OR tree_gain > 0
    GROUP BY model_name, disease, feature
)
SELECT model_name, disease,
       CAST(row_number() OVER (PARTITION BY model_name, disease ORDER BY round(importance, 9) DESC, feature) AS INT)
           AS place,
       feature, coalesce(question_en, feature) AS question, importance
FROM shares LEFT JOIN evidence_catalog ON evidence = feature
WHERE importance > 0
QUALIFY place <= 10
