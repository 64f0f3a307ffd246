SELECT model_name, label, count(*) AS n_patients, count(*) FILTER (right_full) AS n_right_full,
       count(*) FILTER (right_questionnaire) AS n_right_questionnaire,
       count(*) FILTER (right_full AND NOT right_questionnaire) AS n_degraded,
       count(*) FILTER (right_questionnaire AND NOT right_full) AS n_improved
FROM run_pairs
GROUP BY model_name, label
