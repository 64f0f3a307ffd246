-- Every distinct line with its fields by header name, and whether it is accepted.
WITH parsed AS (
    SELECT DISTINCT file_name, line_no,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){6}') THEN list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
           ) END AS fields
    FROM patient_lines
),
headers AS (
    SELECT file_name, fields AS heading FROM parsed
    WHERE line_no = 1
      AND list_sort(fields) = ['AGE', 'DIFFERENTIAL_DIAGNOSIS', 'EVIDENCES', 'INITIAL_EVIDENCE', 'PATHOLOGY', 'SEX']
)
SELECT file_name, line_no, split_part(file_name, '_', 1) AS data_split, heading IS NOT NULL AS header_ok,
       fields[list_position(heading, 'AGE')] AS age, fields[list_position(heading, 'SEX')] AS sex,
       fields[list_position(heading, 'PATHOLOGY')] AS pathology,
       fields[list_position(heading, 'EVIDENCES')] AS evidences,
       fields[list_position(heading, 'INITIAL_EVIDENCE')] AS initial_evidence,
       fields[list_position(heading, 'DIFFERENTIAL_DIAGNOSIS')] AS differential_diagnosis,
       line_no <> 1 AND header_ok AND fields IS NOT NULL
           AND regexp_full_match(coalesce(age, ''), '[0-9]{0,3}') AS is_accepted
FROM parsed LEFT JOIN headers USING (file_name)
