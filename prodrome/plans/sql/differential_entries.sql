-- uses: entries
SELECT patient_id, diagnosis, score, severity, (rank() OVER falling + count(*) OVER falling) / 2 AS avg_rank
FROM entries LEFT JOIN condition_catalog ON condition_name = diagnosis
WINDOW falling AS (PARTITION BY patient_id ORDER BY score DESC)
