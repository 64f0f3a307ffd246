-- uses: run_pairs.replayed, shift_counts
SELECT * FROM shift_counts
