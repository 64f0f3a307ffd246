-- uses: cases.validate, single_diagnoses
SELECT * EXCLUDE (n_confirmed) FROM single_diagnoses
