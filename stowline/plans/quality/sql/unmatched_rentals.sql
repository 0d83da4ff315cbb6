-- needs: readable_units, readable_rentals
SELECT line_no, facility_name, unit_number,
    CASE
        WHEN facility_name IS NULL OR unit_number IS NULL THEN 'missing_key'
        WHEN facility_name IN (SELECT facility_name FROM readable_units) THEN 'unknown_number'
        ELSE 'unknown_facility'
    END AS cause
FROM readable_rentals
ANTI JOIN readable_units USING (facility_name, unit_number)
