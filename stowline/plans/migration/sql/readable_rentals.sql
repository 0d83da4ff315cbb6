-- The rent-roll lines that tables are built from, unless screening narrows them down.
-- needs: decoded_rentals
SELECT * FROM decoded_rentals WHERE NOT bad_number
