-- The readable lines that name a rental, with their times.
-- needs: readable_rentals
SELECT r.*, received_at, exported_at
FROM readable_rentals AS r
JOIN rental_lines USING (batch, line_no)
WHERE r.facility_name IS NOT NULL AND r.unit_number IS NOT NULL AND startdate IS NOT NULL
