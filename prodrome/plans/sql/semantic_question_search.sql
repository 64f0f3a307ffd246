-- uses: complaint_distances
SELECT consultation_id, place, evidence, question_en, distance
FROM complaint_distances JOIN evidence_catalog USING (evidence)
WHERE place <= 25
