-- uses: findings
SELECT source, id, list(token ORDER BY token) AS found,
       list(token ORDER BY token) FILTER (data_type = 'B') AS found_binary
FROM findings
GROUP BY source, id
