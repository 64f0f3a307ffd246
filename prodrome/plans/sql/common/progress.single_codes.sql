-- uses: binary_codes
SELECT evidence AS id, [evidence] AS asked, [evidence] AS confirmed FROM binary_codes
