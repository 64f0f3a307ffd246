-- uses: finding_lists
SELECT id, found_binary AS asked, found_binary AS confirmed FROM finding_lists WHERE source = 'log'
