-- uses: cases.prototypes, linear_terms, predicted_shares
SELECT t.id AS edit_id, diagnosis, feature,
       CAST(row_number() OVER (PARTITION BY t.id, diagnosis ORDER BY weight * feature_value DESC, feature) AS INT)
           AS place,
       coalesce(question_en, feature) AS question, feature_value, weight * feature_value AS contribution
FROM linear_terms t JOIN predicted_shares p ON p.id = t.id AND diagnosis = disease
LEFT JOIN evidence_catalog ON evidence = feature
WHERE model_name = 'composition' AND predicted_share >= 0.01 AND weight * feature_value > 0
  AND (feature IN ('AGE', 'SEX') OR data_type = 'B')
