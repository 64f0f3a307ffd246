-- uses: finding_lists, binary_codes
SELECT id, found_binary AS asked, found_binary AS confirmed, (SELECT list(evidence) FROM binary_codes) AS says_yes
FROM finding_lists
WHERE source = 'log' AND len(found_binary) > 0
