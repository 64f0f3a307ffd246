-- uses: misdiagnosis_edges
SELECT model_name, run_name, focus, actual, predicted, if(focus = actual, 'out', 'in') AS direction, weight
FROM misdiagnosis_edges
JOIN (SELECT DISTINCT model_name, run_name, actual AS focus FROM misdiagnosis_edges) USING (model_name, run_name)
WHERE focus IN (actual, predicted) AND weight > 0
