-- uses: cases.validate, predicted_shares, actual_shares
WITH settings AS (
    SELECT {actual_permille: a, predicted_permille: p, with_override: o} AS setting
    FROM unnest([5, 10, 20, 50]) x(a), unnest([5, 10, 20, 50]) y(p), unnest([false, true]) z(o)
), actual AS (
    SELECT setting, patient_id AS id, diagnosis, actual_share FROM actual_shares, settings
    WHERE actual_share >= setting.actual_permille / 1000 AND patient_id IN (SELECT id FROM cases)
), predicted AS (
    SELECT setting, id, diagnosis, predicted_share
    FROM predicted_shares LEFT JOIN condition_catalog ON condition_name = diagnosis, settings
    WHERE predicted_share >= setting.predicted_permille / 1000
       OR setting.with_override AND predicted_share >= 0.001 AND severity <= 2
), ranks AS (
    SELECT setting, id, rank() OVER by_actual + count(*) OVER by_actual AS x,
           rank() OVER by_predicted + count(*) OVER by_predicted AS y
    FROM predicted JOIN actual USING (setting, id, diagnosis)
    WINDOW by_actual AS (PARTITION BY setting, id ORDER BY actual_share),
           by_predicted AS (PARTITION BY setting, id ORDER BY predicted_share)
), overlap AS (
    SELECT setting, id, count(*) AS n_shared,
           CASE WHEN count(*) = 1 THEN 1 WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS spearman
    FROM ranks GROUP BY ALL
), sizes AS (
    SELECT setting, id, count(*) AS n_actual FROM actual GROUP BY ALL
), lists AS (
    SELECT setting, id, list(diagnosis ORDER BY predicted_share DESC, diagnosis) AS diagnoses FROM predicted GROUP BY ALL
)
SELECT setting.actual_permille, setting.predicted_permille, setting.with_override, count(*) AS n_patients,
       avg(coalesce(n_actual, 0)) AS mean_actual_size, avg(coalesce(len(diagnoses), 0)) AS mean_predicted_size,
       avg(if(diagnoses[1] = pathology, 1, 0)) AS gtpa1, avg(if(list_contains(diagnoses, pathology), 1, 0)) AS gtpa,
       avg(coalesce(n_shared, 0) / n_actual) AS ddr, avg(coalesce(n_shared, 0) / len(diagnoses)) AS ddp,
       avg(spearman) AS spearman
FROM (SELECT setting, id, pathology FROM cases, settings)
LEFT JOIN sizes USING (setting, id) LEFT JOIN lists USING (setting, id) LEFT JOIN overlap USING (setting, id)
GROUP BY ALL
