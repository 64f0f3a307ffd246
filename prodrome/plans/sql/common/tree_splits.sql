SELECT *
FROM model_trees JOIN (
    SELECT model_name, disease, tree_no, node_no // 2 AS node_no, arg_min(node_value, node_no) AS left_value,
           arg_max(node_value, node_no) AS right_value, sum(n_samples * impurity) AS children_mass
    FROM model_trees
    GROUP BY model_name, disease, tree_no, node_no // 2
    HAVING count(*) = 2
) USING (model_name, disease, tree_no, node_no)
WHERE feature IS NOT NULL
