-- uses: patient_cases, finding_lists
SELECT *, len(confirmed) / nullif(len(found), 0) AS hit_rate,
       list_sort(list_filter(found || confirmed, lambda c: list_contains(found, c) <> list_contains(confirmed, c)))
           AS missed
FROM (
    SELECT patient_id, q.initial_evidence, p.found_binary AS found, coalesce(l.found_binary, []) AS confirmed
    FROM questionnaire_log q JOIN patient_cases p ON p.id = patient_id
    LEFT JOIN finding_lists l ON source = 'log' AND l.id = patient_id
)
