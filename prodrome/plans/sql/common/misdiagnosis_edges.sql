-- uses: saved_verdicts
-- Weights are rounded in whole numbers, halves to even.
SELECT model_name, run_name, actual, predicted, n_misses,
       (whole + if(2 * rest > total OR (2 * rest = total AND whole % 2 = 1), 1, 0)) / unit AS weight
FROM (
    SELECT *, n_misses * unit // total AS whole, n_misses * unit % total AS rest
    FROM (
        SELECT model_name, run_name, label AS actual, diagnosis AS predicted, count(*) AS n_misses,
               sum(count(*)) OVER (PARTITION BY model_name, run_name, label) AS total,
               if(run_name = 'full', 1000, 100000) AS unit
        FROM saved_verdicts WHERE label <> diagnosis GROUP BY model_name, run_name, label, diagnosis
    )
)
