-- needs: combined_unit_files
SELECT delivery_id AS batch, id AS line_no, * FROM combined_unit_files
