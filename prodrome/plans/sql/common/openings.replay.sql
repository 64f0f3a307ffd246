-- uses: patient_cases, binary_codes
SELECT id, [initial_evidence] AS asked, [initial_evidence] AS confirmed, found_binary AS says_yes
FROM patient_cases
WHERE data_split = 'validate' AND initial_evidence IN (SELECT evidence FROM binary_codes)
