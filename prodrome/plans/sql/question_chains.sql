-- uses: openings.chain, interviews
SELECT id AS patient_id, CAST(question_no AS INT) AS question_no, evidence
FROM (SELECT id, unnest(asked) AS evidence, generate_subscripts(asked, 1) AS question_no FROM interviews)
JOIN openings USING (id)
WHERE question_no > len(asked)
