-- uses: misdiagnosis_edges
SELECT model_name, actual, predicted, n_misses, weight FROM misdiagnosis_edges WHERE run_name = 'full' AND weight > 0
