-- needs: combined_rent_roll_files
SELECT delivery_id AS batch, id AS line_no, * FROM combined_rent_roll_files
