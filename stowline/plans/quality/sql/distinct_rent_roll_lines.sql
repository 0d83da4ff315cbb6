-- needs: readable_rentals
SELECT min(line_no) AS line_no, count(*) AS copies, facility_name, unit_number, first_name, last_name, phone, email,
    rent_start_date, rent_end_date, monthly_rent, current_rent_owed
FROM readable_rentals
GROUP BY ALL
