SELECT patient_id, regexp_extract(pair, '(?s)^..(.*).,[^,]*$', 1) AS diagnosis,
       CAST(regexp_extract(pair, '([^, ]*)\]$', 1) AS DOUBLE) AS score
FROM (
    SELECT patient_id, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS pair_no
    FROM (
        SELECT patient_id, regexp_extract_all(
            differential_diagnosis, '\[(''[^'']*''|"[^"]*"), *\d+(\.\d+)?([eE][+-]?\d+)?\]'
        ) AS pairs
        FROM patients
    )
)
QUALIFY pair_no = min(pair_no) OVER (PARTITION BY patient_id, diagnosis)
