-- uses: cases.validate, path_support
SELECT id AS patient_id, * EXCLUDE (id) FROM path_support
