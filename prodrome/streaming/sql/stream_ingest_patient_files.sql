-- uses: delivered_lines
SELECT file_name, header_ok, count(*) FILTER (is_accepted) AS n_accepted,
       count(*) FILTER (line_no <> 1 AND NOT is_accepted) AS n_rejected,
       count(pathology) FILTER (is_accepted) AS n_labelled
FROM delivered_lines
GROUP BY file_name, header_ok
