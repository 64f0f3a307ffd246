-- uses: saved_verdicts
SELECT model_name, run_name, label, count(*) AS n_patients, count(*) FILTER (label <> diagnosis) AS n_errors,
       count(*) FILTER (label <> diagnosis AND diagnosis = 'NA') AS n_undiagnosed,
       CAST(row_number() OVER (PARTITION BY model_name, run_name ORDER BY n_errors DESC, label) AS INT) AS place
FROM saved_verdicts
GROUP BY model_name, run_name, label
HAVING n_errors > 0
