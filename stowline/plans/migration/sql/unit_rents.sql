-- Each distinct rent of each unit, with the line on which it first appears.
-- needs: readable_rentals
SELECT batch, facility_name, unit_number, monthly_rent, rent_money, min(line_no) AS rent_line
FROM readable_rentals
GROUP BY ALL
