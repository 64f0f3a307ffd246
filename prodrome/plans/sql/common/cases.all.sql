-- uses: patient_cases
SELECT * FROM patient_cases
