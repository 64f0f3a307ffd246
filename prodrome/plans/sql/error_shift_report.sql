-- uses: saved_verdicts, logged_interviews
WITH degraded AS (
    SELECT model_name, f.pathology, missed, initial_evidence
    FROM saved_verdicts f JOIN saved_verdicts q USING (patient_id, model_name) JOIN logged_interviews USING (patient_id)
    WHERE f.run_name = 'full' AND f.label <> 'NA' AND f.diagnosis = f.pathology
      AND q.run_name = 'questionnaire' AND (q.probability >= 0.5 AND q.disease = q.pathology) IS NOT TRUE
),
counts AS (
    SELECT model_name, pathology, kind, evidence, count(*) AS n_patients
    FROM (
        SELECT model_name, pathology, 'missed' AS kind, unnest(missed) AS evidence FROM degraded
        UNION ALL
        SELECT model_name, pathology, 'initial', initial_evidence FROM degraded WHERE initial_evidence IS NOT NULL
    )
    GROUP BY ALL
)
SELECT model_name, pathology, kind, evidence,
       CAST(row_number() OVER (PARTITION BY model_name, pathology, kind ORDER BY n_patients DESC, evidence) AS INT)
           AS place,
       n_patients, coalesce(question_en, evidence) AS question
FROM counts LEFT JOIN evidence_catalog USING (evidence)
QUALIFY place <= 10
