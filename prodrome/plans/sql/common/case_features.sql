-- The features of the cases that aren't 0 for being absent.
SELECT id, 'AGE' AS feature, CAST(age AS DOUBLE) AS feature_value FROM cases
UNION ALL SELECT id, 'SEX', sex FROM cases
UNION ALL SELECT id, unnest(found), 1 FROM cases
