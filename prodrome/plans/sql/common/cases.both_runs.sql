-- uses: openings.replay, interviews
SELECT {patient: id, run: 'full'} AS id, pathology, age, sex, found FROM interviews JOIN patient_cases USING (id)
UNION ALL
SELECT {patient: id, run: 'questionnaire'}, pathology, age, sex, confirmed FROM interviews JOIN patient_cases USING (id)
