SELECT line_no, phone, len(regexp_extract_all(phone, '[0-9]'))::INT AS digit_count,
    if(digit_count < 9, 'too_short', 'too_long') AS problem
FROM rent_roll
WHERE phone <> '' AND digit_count NOT BETWEEN 9 AND 10
