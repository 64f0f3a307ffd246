-- uses: cases.consulted, path_support, logistic_leaders.rounded, logistic_support
SELECT id AS consultation_id, * EXCLUDE (id) FROM (SELECT * FROM path_support UNION ALL SELECT * FROM logistic_support)
