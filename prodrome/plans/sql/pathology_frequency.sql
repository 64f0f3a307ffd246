-- uses: scope_diseases
SELECT data_split, pathology, count(*) AS n_patients,
       count(*) / sum(count(*)) OVER (PARTITION BY data_split) AS frequency, count(disease) > 0 AS in_scope,
       CAST(row_number() OVER (PARTITION BY data_split ORDER BY count(*) DESC, pathology) AS INT) AS place
FROM patients LEFT JOIN scope_diseases ON disease = pathology
WHERE pathology IS NOT NULL
GROUP BY data_split, pathology
