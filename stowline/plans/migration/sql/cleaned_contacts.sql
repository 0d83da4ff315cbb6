-- needs: decoded_rentals
SELECT line_no, firstname, lastname, email, clean_phone AS phone FROM decoded_rentals
