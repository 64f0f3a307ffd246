-- uses: saved_verdicts
SELECT model_name,
       CASE WHEN right_full IS NULL OR right_asked IS NULL THEN 'unpaired'
            WHEN right_full THEN if(right_asked, 'both_right', 'degraded')
            ELSE if(right_asked, 'improved', 'both_wrong') END AS shift,
       count(*) AS n_patients
FROM (
    SELECT model_name, bool_or(label = diagnosis) FILTER (run_name = 'full') AS right_full,
           bool_or(label = diagnosis) FILTER (run_name = 'questionnaire') AS right_asked
    FROM saved_verdicts
    WHERE run_name IN ('full', 'questionnaire')
    GROUP BY patient_id, model_name
)
GROUP BY model_name, shift
