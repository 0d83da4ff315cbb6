-- needs: decoded_rentals
SELECT line_no, startdate, enddate, first_due_date FROM decoded_rentals
