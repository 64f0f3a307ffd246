-- Every token that the catalog allows.
SELECT evidence, data_type, NULL AS value, evidence AS token, false AS is_scale, false AS is_default
FROM evidence_catalog
WHERE data_type = 'B'
UNION ALL
SELECT evidence, data_type, value, evidence || '_@_' || value,
       data_type = 'C' AND NOT contains(possible_values, '"'),
       data_type = 'C' AND value IS NOT DISTINCT FROM default_value
FROM (SELECT *, unnest(from_json(try_cast(possible_values AS JSON), '["VARCHAR"]')) AS value FROM evidence_catalog)
WHERE data_type IN ('C', 'M')
