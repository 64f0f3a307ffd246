SELECT patient_id, model_name, run_name, s.disease, s.probability
FROM (SELECT *, unnest(scores) AS s FROM saved_scores)
WHERE s.disease IS NOT NULL AND NOT isnan(s.probability)
