-- uses: visitors, openings.consultation, interviews
SELECT id, age, sex, confirmed AS found FROM interviews JOIN visitors USING (id)
