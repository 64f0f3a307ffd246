-- uses: openings.consultation, interviews
SELECT id AS consultation_id, CAST(question_no AS INT) AS question_no, evidence,
       if(question_no <= len(asked), 'search', 'adaptive') AS stage, list_contains(says_yes, evidence) AS is_yes
FROM (SELECT id, unnest(asked) AS evidence, generate_subscripts(asked, 1) AS question_no FROM interviews)
JOIN openings USING (id)
