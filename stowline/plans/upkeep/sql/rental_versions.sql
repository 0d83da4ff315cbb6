-- needs: rental_lines=feed_lines, rental_statements
WITH corrected AS (
    SELECT *, (enddate, monthly_rent, current_rent_owed, true) AS terms
    FROM rental_statements
    WHERE exported_at IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY facility_name, unit_number, startdate, exported_at)
), changes AS (
    SELECT * FROM corrected
    QUALIFY terms IS DISTINCT FROM
        lag(terms) OVER (PARTITION BY facility_name, unit_number, startdate ORDER BY exported_at)
)
SELECT facility_name, unit_number, startdate, (row_number() OVER rental)::INT AS version_no,
    enddate, monthly_rent, current_rent_owed, exported_at AS valid_from, lead(exported_at) OVER rental AS valid_to
FROM changes
WINDOW rental AS (PARTITION BY facility_name, unit_number, startdate ORDER BY exported_at)
