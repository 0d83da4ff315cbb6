-- needs: readable_units, readable_rentals
WITH listed AS (
    SELECT facility_name, unit_number, count(*) AS lines, count(DISTINCT [unit_size, unit_type]) AS descriptions,
        first(unit_size ORDER BY line_no) AS unit_size, first(unit_type ORDER BY line_no) AS unit_type
    FROM readable_units
    GROUP BY facility_name, unit_number
), rented AS (
    SELECT facility_name, unit_number, count(*) AS lines FROM readable_rentals GROUP BY ALL
)
SELECT facility_name, unit_number, coalesce(listed.lines, 0) AS unit_lines, coalesce(rented.lines, 0) AS roll_lines,
    coalesce(descriptions, 0) AS descriptions, unit_size, unit_type,
    CASE WHEN unit_lines = 0 THEN 'unlisted' WHEN roll_lines = 0 THEN 'never_rented' ELSE 'both' END AS status
FROM listed
FULL JOIN rented USING (facility_name, unit_number)
WHERE facility_name IS NOT NULL AND unit_number IS NOT NULL
