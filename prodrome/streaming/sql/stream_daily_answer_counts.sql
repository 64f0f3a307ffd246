SELECT CAST(make_timestamp(epoch_us(answered_at)) AS DATE) AS answer_date, evidence, count(*) AS n_answers,
       count(*) FILTER (answer = 'y') AS n_yes,
       count(*) FILTER (answer IS NULL OR answer NOT IN ('y', 'n')) AS n_malformed,
       count(*) FILTER (epoch_us(received_at) - epoch_us(answered_at) > 3600000000) AS n_late
FROM (SELECT DISTINCT * FROM consultation_answers)
GROUP BY answer_date, evidence
