-- uses: evidence_rates
SELECT evidence, pathology, n_patients, n_with, rate FROM evidence_rates
