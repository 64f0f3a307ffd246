-- uses: progress.logged, next_choices
SELECT id AS patient_id, evidence AS next_evidence, coalesce(question_en, evidence) AS question, distance
FROM next_choices JOIN evidence_catalog USING (evidence)
WHERE place = 1
