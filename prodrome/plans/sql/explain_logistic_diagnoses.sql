-- uses: cases.validate, logistic_leaders.unrounded, logistic_support
SELECT id AS patient_id, * EXCLUDE (id, model_name) FROM logistic_support
