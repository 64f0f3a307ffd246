-- uses: evaluated.saved, predicted.saved, patient_metrics
SELECT run_name, pathology, count(*) AS n_patients, avg(gtpa1) AS gtpa1, avg(gtpa) AS gtpa, avg(ddr) AS ddr,
       avg(ddp) AS ddp, avg(spearman) AS spearman, count(spearman) AS n_spearman
FROM (
    SELECT * FROM patient_metrics WHERE pathology IN (SELECT condition_name FROM condition_catalog)
    UNION ALL
    SELECT * REPLACE ('(all)' AS pathology) FROM patient_metrics
)
GROUP BY run_name, pathology
