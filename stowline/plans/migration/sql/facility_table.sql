-- needs: readable_units
SELECT row_number() OVER (ORDER BY facility_name) AS facilityid, facility_name AS name
FROM readable_units
WHERE facility_name IS NOT NULL
GROUP BY facility_name
