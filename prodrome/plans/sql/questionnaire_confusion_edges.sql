-- uses: misdiagnosis_edges
SELECT model_name, actual, predicted,
       CAST(row_number() OVER (PARTITION BY model_name ORDER BY q.weight DESC, actual, predicted) AS INT) AS place,
       q.n_misses, coalesce(f.n_misses, 0) AS n_misses_full, q.weight
FROM misdiagnosis_edges q
LEFT JOIN (SELECT * FROM misdiagnosis_edges WHERE run_name = 'full') f USING (model_name, actual, predicted)
WHERE q.run_name = 'questionnaire' AND q.weight > 0
