SELECT patient_id, run_name, pathology FROM saved_differentials JOIN patients USING (patient_id)
