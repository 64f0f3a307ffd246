-- uses: findings
WITH train AS (
    SELECT patient_id, condition_name FROM patients JOIN condition_catalog ON condition_name = pathology
    WHERE data_split = 'train'
),
listed AS (
    SELECT condition_name, evidence, max(kind) AS kind
    FROM (
        SELECT condition_name, unnest(json_keys(try_cast(symptoms AS JSON))) AS evidence, 'symptom' AS kind
        FROM condition_catalog
        UNION ALL
        SELECT condition_name, unnest(json_keys(try_cast(antecedents AS JSON))), 'antecedent' FROM condition_catalog
    )
    GROUP BY condition_name, evidence
),
seen AS (
    SELECT condition_name, evidence, count(DISTINCT id) AS n
    FROM findings JOIN train ON source = 'patient' AND id = patient_id
    GROUP BY condition_name, evidence
)
SELECT condition_name, evidence, coalesce(kind, 'unlisted') AS listed_as, coalesce(n, 0) AS n_with,
       n_with / size AS rate
FROM listed FULL JOIN seen USING (condition_name, evidence)
LEFT JOIN (SELECT condition_name, count(*) AS size FROM train GROUP BY condition_name) USING (condition_name)
