-- uses: run_pairs, shift_counts
SELECT *, CAST(row_number() OVER (PARTITION BY model_name ORDER BY n_degraded DESC, label) AS INT) AS place
FROM shift_counts
