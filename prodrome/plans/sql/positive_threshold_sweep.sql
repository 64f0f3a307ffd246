-- uses: saved_verdicts
SELECT model_name, run_name, threshold_pct, count(*) FILTER (label = given) AS n_matched,
       count(*) FILTER (label <> given AND given = 'NA') AS n_overlooked,
       count(*) FILTER (label <> given AND label = 'NA') AS n_false_alarm,
       count(*) - n_matched - n_overlooked - n_false_alarm AS n_confused, 1 - n_matched / count(*) AS error_rate
FROM (
    SELECT *, if(probability >= threshold_pct / 100, disease, 'NA') AS given
    FROM (SELECT *, CAST(unnest(range(5, 100, 5)) AS INT) AS threshold_pct FROM saved_verdicts)
)
GROUP BY model_name, run_name, threshold_pct
