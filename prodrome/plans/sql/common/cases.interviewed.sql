-- uses: openings.replay, interviews
SELECT id, pathology, age, sex, confirmed AS found FROM interviews JOIN patient_cases USING (id)
