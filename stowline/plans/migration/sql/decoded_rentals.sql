-- Every rent-roll line with its fields typed, its contacts cleaned and its dates read.
-- needs: white_space, rental_lines, amount_texts, date_texts
SELECT line.batch, line.line_no,
    nullif(line.facility_name, '') AS facility_name,
    CASE
        WHEN regexp_full_match(trim(line.unit_number, (FROM white_space)), '[+-]?[0-9]+')
        THEN try_cast(trim(line.unit_number, (FROM white_space)) AS INT)
    END AS unit_number,
    nullif(line.first_name, '') AS first_name,
    nullif(line.last_name, '') AS last_name,
    nullif(line.phone, '') AS phone,
    nullif(line.email, '') AS email,
    nullif(line.rent_start_date, '') AS rent_start_date,
    nullif(line.rent_end_date, '') AS rent_end_date,
    rent.amount AS monthly_rent,
    owed.amount AS current_rent_owed,
    rent.money AS rent_money,
    owed.money AS owed_money,
    trim(nullif(line.first_name, ''), (FROM white_space) || chr(28) || chr(29) || chr(30) || chr(31)) AS firstname,
    trim(nullif(line.last_name, ''), (FROM white_space) || chr(28) || chr(29) || chr(30) || chr(31)) AS lastname,
    replace(regexp_replace(nullif(line.phone, ''), '[^\p{L}\p{N}_\t-\r\x{85}\p{Z}]', '', 'g'), ' ', '') AS clean_phone,
    starts.moment AS startdate,
    ends.moment AS enddate,
    starts.next_month_start AS first_due_date,
    coalesce(
        line.unit_number <> ''
        AND try_cast(regexp_extract(trim(line.unit_number, (FROM white_space)), '^[+-]?[0-9]+$') AS INT) IS NULL
        OR rent.unreadable OR owed.unreadable,
        false
    ) AS bad_number
FROM rental_lines AS line
LEFT JOIN amount_texts AS rent ON rent.text = line.monthly_rent
LEFT JOIN amount_texts AS owed ON owed.text = line.current_rent_owed
LEFT JOIN date_texts AS starts ON starts.text = line.rent_start_date
LEFT JOIN date_texts AS ends ON ends.text = line.rent_end_date
