-- The Unicode white space characters, as one text for trim().
SELECT string_agg(chr(code::INT), '') AS characters
FROM range(1, 12289) AS codes(code)
WHERE regexp_full_match(chr(code::INT), '[\t-\r\x{85}\p{Z}]')
