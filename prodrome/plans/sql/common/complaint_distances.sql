WITH vectors AS (
    SELECT evidence, consultation_id,
           CAST(list_filter(vector, lambda x: isfinite(x)) AS DOUBLE[]) AS finite,
           CASE WHEN len(vector) = 32 AND len(finite) = 32 THEN finite END AS v
    FROM (
        SELECT evidence, question_vector AS vector FROM evidence_catalog WHERE data_type = 'B'
        UNION ALL BY NAME
        SELECT consultation_id, complaint_vector AS vector FROM consultations
    )
)
SELECT c.consultation_id, q.evidence,
       round(1 - coalesce(
           list_dot_product(q.v, c.v) / nullif(sqrt(list_dot_product(q.v, q.v) * list_dot_product(c.v, c.v)), 0), 0
       ), 9) AS distance,
       CAST(row_number() OVER (PARTITION BY c.consultation_id ORDER BY distance, q.evidence) AS INT) AS place
FROM vectors c, vectors q
WHERE c.consultation_id IS NOT NULL AND q.evidence IS NOT NULL
