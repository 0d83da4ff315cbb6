-- Every readable text in a date field, with the moment it stands for.
-- needs: white_space, rental_lines
WITH stripped AS (
    SELECT text, trim(text, (FROM white_space)) AS bare
    FROM (SELECT rent_start_date AS text FROM rental_lines UNION SELECT rent_end_date FROM rental_lines)
), texts AS (
    SELECT *,
        [try_cast(number AS INT) FOR number IN regexp_extract_all(bare, '[0-9]+')] AS n,
        regexp_replace(bare, '[ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2})?$', '') AS without_time,
        month(try_strptime(regexp_extract(bare, '[A-Za-z]+'), ['%b', '%B'])) AS named
    FROM stripped
), parts AS (
    SELECT text, n,
        CASE WHEN n[1] > 12 THEN [n[2], n[1]] ELSE [n[1], n[2]] END AS month_day,
        CASE
            WHEN regexp_full_match(without_time, '\d{4}(-\d\d?-|/\d\d?/)\d\d?') THEN n[1:3]
            WHEN regexp_full_match(without_time, '\d\d?(-\d\d?-|/\d\d?/)\d{4}') THEN [n[3]] || month_day
            WHEN regexp_full_match(bare, '\d\d?/\d\d?/\d\d') THEN [n[3] + if(n[3] <= 75, 2000, 1900)] || month_day
            WHEN regexp_full_match(bare, '\d{8}') THEN [n[1] // 10000, n[1] // 100 % 100, n[1] % 100]
            WHEN regexp_full_match(bare, '\d{4}-\d\d?') THEN [n[1], n[2], 1]
            WHEN regexp_full_match(bare, '([A-Za-z]+ \d\d?,|\d\d? [A-Za-z]+) \d{4}') THEN [n[2], named, n[1]]
        END AS ymd
    FROM texts
)
SELECT text,
    try(make_date(ymd[1], ymd[2], ymd[3]))
        + to_seconds(coalesce(n[4], 0) * 3600 + coalesce(n[5], 0) * 60 + coalesce(n[6], 0)) AS moment,
    (last_day(moment) + 1) + moment::TIME AS next_month_start
FROM parts
WHERE ymd[1] >= 1000 AND coalesce(n[4], 0) < 24 AND coalesce(n[5], 0) < 60 AND coalesce(n[6], 0) < 60
