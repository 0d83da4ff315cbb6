-- needs: decoded_rentals
SELECT line_no, line.facility_name, line.rent_start_date, line.rent_end_date,
    if(enddate IS NULL, 'unreadable', 'before_start') AS problem
FROM rent_roll AS line
JOIN decoded_rentals USING (line_no)
WHERE line.rent_end_date <> '' AND (enddate IS NULL OR enddate < startdate)
