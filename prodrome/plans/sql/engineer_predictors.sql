-- uses: predictors
SELECT patient_id, predictor, predictor_value FROM predictors
