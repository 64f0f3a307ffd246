WITH winners AS (
    SELECT * FROM prototype_edits
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT patient_id, data_split, w.age, w.sex, w.pathology, w.evidences, w.initial_evidence, w.differential_diagnosis,
       edit_id, if(data_split IS NULL, 'inserted', 'updated') AS merge_action
FROM winners w LEFT JOIN patients USING (patient_id)
UNION ALL
SELECT patient_id, data_split, age, sex, pathology, evidences, initial_evidence, differential_diagnosis, NULL, 'kept'
FROM patients ANTI JOIN winners USING (patient_id)
