-- uses: patient_cases, tokens, entries
WITH token_counts AS (SELECT id, count(*) AS n_tokens FROM tokens WHERE source = 'patient' GROUP BY id),
checks AS (
    SELECT patient_id, p.data_split, unnest([
        {issue: 'age', has_it: p.age IS NULL OR p.age < 0},
        {issue: 'sex', has_it: p.sex IS NULL OR p.sex NOT IN ('F', 'M')},
        {issue: 'pathology', has_it: condition_name IS NULL},
        {issue: 'no_findings', has_it: len(found) = 0},
        {issue: 'dropped_tokens', has_it: n_tokens > len(found)},
        {issue: 'initial_evidence', has_it: list_contains(found_binary, p.initial_evidence) IS NOT TRUE},
        {issue: 'no_differential', has_it: patient_id NOT IN (SELECT patient_id FROM entries)},
        {issue: 'unknown_diagnosis', has_it: patient_id IN (
            SELECT patient_id FROM entries ANTI JOIN condition_catalog ON condition_name = diagnosis
        )}
    ], recursive := true)
    FROM patients p JOIN patient_cases ON id = patient_id LEFT JOIN token_counts USING (id)
    LEFT JOIN condition_catalog ON condition_name = p.pathology
)
SELECT data_split, issue, count(*) FILTER (has_it) AS n_patients, n_patients / count(*) AS issue_share,
       min(patient_id) FILTER (has_it) AS first_patient_id
FROM checks
GROUP BY data_split, issue
