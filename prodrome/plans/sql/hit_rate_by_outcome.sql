-- uses: saved_verdicts, logged_interviews
SELECT model_name, count(*) AS n_patients, count(*) FILTER (label <> diagnosis) AS n_misdiagnosed,
       avg(hit_rate) AS mean_hit_rate, avg(hit_rate) FILTER (label <> diagnosis) AS mean_hit_rate_misdiagnosed
FROM saved_verdicts JOIN logged_interviews USING (patient_id)
WHERE run_name = 'questionnaire'
GROUP BY model_name
