-- needs: screened_units, screened_rentals
SELECT coalesce(name, '') AS facility_name,
    count(*) FILTER (is_unit) AS unit_lines,
    count(*) FILTER (NOT is_unit) AS roll_lines,
    count(*) FILTER (reason = 'bad_number') AS bad_number,
    count(*) FILTER (reason = 'too_long') AS too_long,
    count(*) FILTER (reason = 'bad_size') AS bad_size,
    count(*) FILTER (reason = 'out_of_range') AS out_of_range,
    count(*) FILTER (reason = 'bad_start') AS bad_start,
    count(*) FILTER (reason = 'unknown_unit') AS unknown_unit,
    bool_and(reason IS NULL) AS ready
FROM (
    SELECT facility_name AS name, reason, true AS is_unit FROM screened_units
    UNION ALL
    SELECT facility_name, reason, false FROM screened_rentals
)
GROUP BY ALL
