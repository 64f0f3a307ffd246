-- uses: levels
-- Weight and value of every feature of a linear model that one of the cases has.
WITH listed AS (SELECT * FROM (SELECT id, unnest(found) AS token FROM cases) JOIN levels USING (token))
SELECT id, model_name, disease, feature, weight, CAST(feature_value AS DOUBLE) AS feature_value
FROM (
    SELECT id, unnest(['(Intercept)', 'AGE', 'SEX']) AS feature, unnest([1, age, sex]) AS feature_value FROM cases
    UNION ALL SELECT id, token, 1 FROM listed
    UNION ALL SELECT id, evidence, try_cast(value AS DOUBLE) FROM listed WHERE is_scale
) JOIN model_weights USING (feature)
UNION ALL
SELECT id, w.model_name, w.disease, w.feature, w.weight, 1
FROM listed JOIN model_weights w ON w.feature = evidence || '_@_Others'
ANTI JOIN model_weights own ON own.model_name = w.model_name AND own.disease = w.disease AND own.feature = token
