-- uses: predictors
WITH inputs AS (
    SELECT * FROM (SELECT * FROM predictors UNION ALL SELECT patient_id, '(Intercept)', 1 FROM patients)
    WHERE patient_id IN (SELECT patient_id FROM patients WHERE data_split = 'train')
)
SELECT a.predictor AS predictor_a, b.predictor AS predictor_b, count(*) AS n_both,
       sum(a.predictor_value * b.predictor_value) AS cross_product
FROM inputs a JOIN inputs b ON a.patient_id = b.patient_id AND a.predictor <= b.predictor
GROUP BY a.predictor, b.predictor
