-- needs: rental_lines=export_and_feed_lines, rental_statements
SELECT facility_name, unit_number, startdate, first_name, last_name, phone, email,
    enddate, monthly_rent, current_rent_owed,
    CASE WHEN batch = 0 THEN 'kept' WHEN min(batch) OVER rental = 0 THEN 'updated' ELSE 'inserted' END AS action
FROM rental_statements
WINDOW rental AS (PARTITION BY facility_name, unit_number, startdate)
QUALIFY row_number() OVER (rental ORDER BY batch DESC, exported_at DESC NULLS LAST, line_no DESC) = 1
