-- uses: standardized_weights
SELECT disease, feature, coalesce(question_en, feature) AS question, feature_sd, label_sd, importance,
       CAST(row_number() OVER (PARTITION BY disease ORDER BY importance DESC NULLS LAST, feature) AS INT) AS place,
       (place <= 10 AND importance > 0) IS TRUE AS is_top
FROM standardized_weights LEFT JOIN evidence_catalog ON evidence = feature
