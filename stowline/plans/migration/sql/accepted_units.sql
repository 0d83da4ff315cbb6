-- needs: screened_units
SELECT * FROM screened_units WHERE reason IS NULL
