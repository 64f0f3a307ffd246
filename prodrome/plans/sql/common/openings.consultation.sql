-- uses: complaint_distances
-- The search stage: the questions nearest to the complaint, up to the first yes.
SELECT id, list(evidence ORDER BY place) AS asked, coalesce(list(evidence) FILTER (is_yes), []) AS confirmed, says_yes
FROM (
    SELECT consultation_id AS id, evidence, place, coalesce(yes_evidences, []) AS says_yes,
           list_contains(says_yes, evidence) AS is_yes
    FROM complaint_distances JOIN consultations USING (consultation_id)
    QUALIFY place <= least(25, min(place) FILTER (is_yes) OVER (PARTITION BY consultation_id))
)
GROUP BY id, says_yes
