-- uses: logistic_probabilities, tree_paths, scope_diseases
SELECT *, round_even(probability * 100, 0) / 100 AS rounded
FROM (
    SELECT * FROM logistic_probabilities WHERE disease IN (SELECT disease FROM scope_diseases)
    UNION ALL
    SELECT id, model_name, disease, if(model_name = 'gradient_boost', 1 / (1 + exp(-sum(leaf))), avg(leaf))
    FROM (SELECT id, model_name, disease, tree_no, arg_max(node_value, node_no) AS leaf FROM tree_paths GROUP BY ALL)
    GROUP BY id, model_name, disease
)
