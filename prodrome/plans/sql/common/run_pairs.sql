-- uses: saved_verdicts
SELECT patient_id, model_name, f.label, q.diagnosis AS questionnaire_diagnosis, f.diagnosis = f.label AS right_full,
       q.diagnosis = f.label AS right_questionnaire
FROM saved_verdicts f JOIN saved_verdicts q USING (patient_id, model_name)
WHERE f.run_name = 'full' AND q.run_name = 'questionnaire'
