-- uses: run_pairs
SELECT model_name,
       CAST(row_number() OVER (PARTITION BY model_name ORDER BY n_degraded DESC, initial_evidence) AS INT) AS place,
       initial_evidence, coalesce(question_en, initial_evidence) AS question, n_degraded, n_pairs
FROM (
    SELECT model_name, initial_evidence, count(*) FILTER (right_full AND NOT right_questionnaire) AS n_degraded,
           count(*) AS n_pairs
    FROM run_pairs JOIN questionnaire_log USING (patient_id)
    WHERE initial_evidence IS NOT NULL
    GROUP BY model_name, initial_evidence
) LEFT JOIN evidence_catalog ON evidence = initial_evidence
WHERE n_degraded > 0
QUALIFY place <= 10
