-- The tokens of all packed lists: those of patients, of logged interviews and of prototypes.
SELECT source, id, unnest(items) AS token, generate_subscripts(items, 1) AS token_no
FROM (
    SELECT source, id,
           list_filter(string_split(regexp_replace(packed, '[\[\]''" ]', '', 'g'), ','), lambda t: t <> '') AS items
    FROM (
        SELECT 'patient' AS source, patient_id AS id, evidences AS packed FROM patients
        UNION ALL SELECT 'log', patient_id, binary_evidences FROM questionnaire_log
        UNION ALL SELECT DISTINCT 'edit', edit_id, evidences FROM prototype_edits
    )
)
