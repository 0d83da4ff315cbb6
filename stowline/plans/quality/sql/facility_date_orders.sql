-- needs: white_space
WITH numbers AS (
    SELECT facility_name,
        regexp_extract_all(
            regexp_extract(trim(text, (FROM white_space)), '^\d\d?(/\d\d?/|-\d\d?-)\d{4}'), '\d+'
        )::INT[] AS n
    FROM (SELECT facility_name, unnest([rent_start_date, rent_end_date]) AS text FROM rent_roll)
    WHERE facility_name <> ''
)
SELECT facility_name,
    count(*) FILTER (n[1] BETWEEN 1 AND 12 AND n[2] BETWEEN 13 AND 31) AS month_first,
    count(*) FILTER (n[1] BETWEEN 13 AND 31 AND n[2] BETWEEN 1 AND 12) AS day_first,
    count(*) FILTER (n[1] BETWEEN 1 AND 12 AND n[2] BETWEEN 1 AND 12 AND n[1] <> n[2]) AS ambiguous,
    CASE sign(day_first - month_first) WHEN 1 THEN 'day_first' WHEN -1 THEN 'month_first' ELSE 'unknown' END
        AS likely_order
FROM numbers
GROUP BY facility_name
