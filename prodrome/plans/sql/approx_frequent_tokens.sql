-- uses: tokens
SELECT data_split, token, n_split, count(DISTINCT id) AS n_patients
FROM tokens JOIN (SELECT *, count(*) OVER (PARTITION BY data_split) AS n_split FROM patients)
    ON source = 'patient' AND id = patient_id
GROUP BY data_split, token, n_split
HAVING 50 * n_patients >= n_split
