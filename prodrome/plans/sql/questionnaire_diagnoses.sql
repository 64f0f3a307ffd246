-- uses: cases.interviewed, single_diagnoses
SELECT * FROM single_diagnoses
