-- uses: cases.both_runs, leaders, scope_diseases
SELECT model_name, coalesce(s.disease, 'NA') AS label,
       bool_or(id.run = 'full' AND diagnosis = coalesce(s.disease, 'NA')) AS right_full,
       bool_or(id.run = 'questionnaire' AND diagnosis = coalesce(s.disease, 'NA')) AS right_questionnaire
FROM leaders JOIN cases USING (id) LEFT JOIN scope_diseases s ON s.disease = pathology
GROUP BY id.patient, model_name, s.disease
