-- uses: openings.replay, interviews
SELECT id AS patient_id, asked, confirmed,
       list_sort(list_filter(
           found_binary || confirmed, lambda c: list_contains(found_binary, c) <> list_contains(confirmed, c)
       )) AS missed,
       len(confirmed) / nullif(len(found_binary), 0) AS hit_rate
FROM interviews JOIN patient_cases USING (id)
