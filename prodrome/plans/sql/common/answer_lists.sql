-- uses: binary_codes
SELECT consultation_id, list(evidence ORDER BY evidence) AS asked,
       coalesce(list(evidence ORDER BY evidence) FILTER (answer = 'y'), []) AS confirmed
FROM (
    SELECT * FROM consultation_answers JOIN binary_codes USING (evidence)
    QUALIFY row_number() OVER (PARTITION BY consultation_id, evidence ORDER BY answered_at DESC, answer_id DESC) = 1
)
GROUP BY consultation_id
