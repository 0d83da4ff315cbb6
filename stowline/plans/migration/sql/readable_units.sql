-- The unit lines that tables are built from, unless screening narrows them down.
-- needs: decoded_units
SELECT * FROM decoded_units WHERE NOT bad_number
