SELECT patient_id, run_name, s.disease AS diagnosis, s.probability AS predicted_share, severity
FROM (SELECT patient_id, run_name, unnest(scores) AS s FROM saved_differentials)
LEFT JOIN condition_catalog ON condition_name = s.disease
WHERE s.disease IS NOT NULL AND NOT isnan(s.probability)
