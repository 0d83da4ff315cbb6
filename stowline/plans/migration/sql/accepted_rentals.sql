-- needs: screened_rentals
SELECT * FROM screened_rentals WHERE reason IS NULL
