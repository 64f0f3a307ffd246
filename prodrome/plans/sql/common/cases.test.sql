-- uses: patient_cases
SELECT * FROM patient_cases WHERE data_split = 'test'
