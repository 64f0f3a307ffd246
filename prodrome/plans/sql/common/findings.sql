-- uses: tokens, levels
SELECT source, id, token_no, levels.*
FROM tokens JOIN levels USING (token)
QUALIFY token_no = min(token_no) OVER (PARTITION BY source, id, if(data_type = 'C', evidence, token))
