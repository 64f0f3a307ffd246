-- uses: run_pairs
SELECT patient_id, model_name, label, questionnaire_diagnosis, initial_evidence, binary_evidences
FROM run_pairs LEFT JOIN questionnaire_log USING (patient_id)
WHERE right_full AND NOT right_questionnaire
