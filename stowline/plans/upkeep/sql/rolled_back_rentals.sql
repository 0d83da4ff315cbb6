-- needs: current_rentals
WITH earlier AS (
    SELECT * FROM rental_statements
    WHERE batch = 0 OR received_at < '2026-08-01'
    QUALIFY row_number() OVER (
        PARTITION BY facility_name, unit_number, startdate
        ORDER BY batch DESC, exported_at DESC NULLS LAST, line_no DESC
    ) = 1
)
SELECT facility_name, unit_number, startdate, if(e.batch IS NULL, 'removed', 'restored') AS action,
    e.enddate, e.monthly_rent, e.current_rent_owed, c.current_rent_owed AS undone_rent_owed
FROM current_rentals AS c
LEFT JOIN earlier AS e USING (facility_name, unit_number, startdate)
WHERE e.batch IS NULL
    OR (e.enddate, e.monthly_rent, e.current_rent_owed)
        IS DISTINCT FROM (c.enddate, c.monthly_rent, c.current_rent_owed)
