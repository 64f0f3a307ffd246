-- uses: patient_cases, scope_diseases
WITH weights AS (SELECT * FROM model_weights JOIN scope_diseases USING (disease)
    WHERE model_name = 'logistic_regression'),
train AS (SELECT * FROM patient_cases WHERE data_split = 'train'),
features AS (
    SELECT feature, stddev_samp(CASE feature WHEN 'AGE' THEN age WHEN 'SEX' THEN sex
                                ELSE if(list_contains(found, feature), 1, 0) END) AS feature_sd
    FROM (SELECT DISTINCT feature FROM weights), train
    GROUP BY feature
),
outcomes AS (SELECT disease, stddev_pop(if(pathology = disease, 1, 0)) AS label_sd FROM scope_diseases,
train GROUP BY disease)
SELECT disease, feature, feature_sd, label_sd, weight * label_sd / nullif(feature_sd, 0) AS importance
FROM weights LEFT JOIN features USING (feature) LEFT JOIN outcomes USING (disease)
WHERE feature <> '(Intercept)'
