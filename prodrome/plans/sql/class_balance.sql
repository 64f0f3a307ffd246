SELECT data_split, condition_name AS disease, count(*) FILTER (pathology = condition_name) AS n_positive,
       count(*) - n_positive AS n_negative, n_positive / count(*) AS positive_share,
       2 * least(n_positive, n_negative) AS n_balanced
FROM patients, condition_catalog
GROUP BY data_split, condition_name
