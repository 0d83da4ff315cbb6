-- needs: readable_rentals
SELECT facility_name, unit_number, count(*) AS roll_lines, count(DISTINCT [monthly_rent]) AS rents,
    min(monthly_rent) AS min_rent, max(monthly_rent) AS max_rent,
    last(monthly_rent ORDER BY line_no) FILTER (monthly_rent IS NOT NULL) AS last_rent
FROM readable_rentals
WHERE facility_name IS NOT NULL AND unit_number IS NOT NULL
GROUP BY facility_name, unit_number
HAVING rents > 1
