-- uses: folded_findings
SELECT patient_id, token AS column_name, CAST(count(*) AS VARCHAR) AS cell
FROM folded_findings WHERE data_type <> 'C' GROUP BY patient_id, token
UNION ALL
SELECT patient_id, evidence, value FROM folded_findings WHERE data_type = 'C' AND value <> if(is_scale, '0', 'NA')
