-- uses: evidence_rates, binary_codes
SELECT evidence, list(coalesce(rate, 0) ORDER BY pathology) AS rates
FROM binary_codes LEFT JOIN evidence_rates USING (evidence)
GROUP BY evidence
