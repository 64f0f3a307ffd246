-- uses: progress.answered, next_choices
SELECT id AS consultation_id, CAST(len(asked) AS INT) AS n_asked, confirmed,
       CASE WHEN len(asked) < 25 THEN evidence END AS next_evidence
FROM progress LEFT JOIN (SELECT * FROM next_choices WHERE place = 1) USING (id)
