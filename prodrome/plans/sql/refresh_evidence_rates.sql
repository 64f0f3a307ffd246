-- uses: delivered_lines, binary_codes
WITH records AS (
    SELECT pathology, is_new, string_split(regexp_replace(coalesce(evidences, ''), '[\[\]''" ]', '', 'g'), ',') AS items
    FROM (
        SELECT data_split, pathology, evidences, false AS is_new FROM patients
        UNION ALL SELECT data_split, pathology, evidences, true FROM delivered_lines WHERE is_accepted
    )
    WHERE data_split = 'train' AND pathology IN (SELECT condition_name FROM condition_catalog)
)
SELECT evidence, pathology, count(*) AS n_patients, count(*) FILTER (is_new) AS n_new,
       count(*) FILTER (list_contains(items, evidence)) AS n_with,
       avg(if(list_contains(items, evidence), 1, 0)) FILTER (NOT is_new) AS rate_before, n_with / n_patients AS rate
FROM records, binary_codes
GROUP BY evidence, pathology
