-- uses: tree_splits, scope_diseases, case_features
-- Every node on the cases' paths, with the feature that led there, its value and the change in node value.
WITH RECURSIVE path AS (
    SELECT id, model_name, disease, tree_no, node_no, node_value, CAST(NULL AS VARCHAR) AS feature,
           CAST(NULL AS DOUBLE) AS feature_value, 0e0 AS credit
    FROM cases, model_trees
    WHERE node_no = 1 AND disease IN (SELECT disease FROM scope_diseases)
    UNION ALL
    SELECT id, model_name, disease, tree_no, 2 * node_no + if(goes_left, 0, 1), if(goes_left, left_value, right_value),
           feature, feature_value, if(goes_left, left_value, right_value) - node_value
    FROM (
        SELECT *, coalesce(feature_value, 0) <= threshold AS goes_left
        FROM (SELECT id, s.* FROM path JOIN tree_splits s USING (model_name, disease, tree_no, node_no))
        LEFT JOIN case_features USING (id, feature)
    )
)
SELECT * FROM path
