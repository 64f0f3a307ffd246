-- uses: finding_lists
SELECT edit_id AS id, patient_id, edited_at, if(isnan(age), 0, coalesce(age, 0)) AS age,
       CAST(sex IS NOT DISTINCT FROM 'M' AS INT) AS sex, coalesce(found, []) AS found
FROM (SELECT DISTINCT * FROM prototype_edits) LEFT JOIN finding_lists ON source = 'edit' AND id = edit_id
