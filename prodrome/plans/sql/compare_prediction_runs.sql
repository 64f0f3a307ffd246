-- uses: cases.stored_runs, leaders, scope_diseases
WITH paired AS (
    SELECT id.patient AS id, model_name, max(diagnosis) FILTER (id.run = 'full') AS full_diagnosis,
           max(diagnosis) FILTER (id.run = 'questionnaire') AS questionnaire_diagnosis
    FROM leaders GROUP BY id.patient, model_name
)
SELECT id AS patient_id, model_name, coalesce(s.disease, 'NA') AS label, full_diagnosis, questionnaire_diagnosis,
       CASE WHEN questionnaire_diagnosis IS NULL THEN 'unpaired'
            WHEN full_diagnosis = label THEN if(questionnaire_diagnosis = label, 'both_right', 'degraded')
            ELSE if(questionnaire_diagnosis = label, 'improved', 'both_wrong') END AS shift,
       initial_evidence,
       if(confirmed IS NULL, NULL, list_sort(list_filter(
           found_binary || confirmed, lambda c: list_contains(found_binary, c) <> list_contains(confirmed, c)
       ))) AS missed
FROM paired JOIN patient_cases USING (id) LEFT JOIN interviews USING (id)
LEFT JOIN scope_diseases s ON s.disease = pathology
