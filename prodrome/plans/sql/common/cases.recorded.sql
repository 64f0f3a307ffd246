-- uses: visitors, answer_lists
SELECT id, age, sex, coalesce(len(asked), 0) AS n_asked, coalesce(confirmed, []) AS found
FROM visitors LEFT JOIN answer_lists ON id = consultation_id
