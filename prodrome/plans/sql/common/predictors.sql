-- uses: folded_findings
SELECT patient_id, predictor, CAST(sum(amount) AS DOUBLE) AS predictor_value
FROM (
    SELECT patient_id, if(is_scale, evidence, token) AS predictor, if(is_scale, try_cast(value AS BIGINT), 1) AS amount
    FROM folded_findings WHERE is_scale OR NOT is_default
    UNION ALL SELECT patient_id, 'AGE', age FROM patients
    UNION ALL SELECT patient_id, 'SEX', 1 FROM patients WHERE sex = 'M'
)
GROUP BY patient_id, predictor
HAVING sum(amount) <> 0
