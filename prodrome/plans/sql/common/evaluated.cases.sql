SELECT id AS patient_id, '' AS run_name, pathology FROM cases
