SELECT consultation_id AS id, try_cast(trim(age, ' ') AS DOUBLE) AS age,
       CAST(sex IS NOT DISTINCT FROM 'm' AS INT) AS sex
FROM consultations
WHERE regexp_full_match(age, ' *[0-9]{1,3} *')
