-- uses: linear_terms, standardized_weights
SELECT id, model_name, feature, disease, probability,
       CAST(row_number() OVER (PARTITION BY id ORDER BY importance * feature_value DESC, feature) AS INT) AS place,
       coalesce(question_en, feature) AS question, feature_value, importance * feature_value AS contribution
FROM logistic_leaders JOIN linear_terms USING (id, model_name, disease)
JOIN standardized_weights USING (disease, feature)
LEFT JOIN evidence_catalog ON evidence = feature
WHERE probability >= 0.5 AND importance * feature_value > 0
QUALIFY place <= 10
