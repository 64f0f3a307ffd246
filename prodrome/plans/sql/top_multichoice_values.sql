-- uses: frequent_values, levels
SELECT evidence, place, token, n_patients, try_cast(value_meaning AS JSON) -> value ->> 'en' AS meaning
FROM frequent_values JOIN levels USING (evidence, token) JOIN evidence_catalog USING (evidence)
