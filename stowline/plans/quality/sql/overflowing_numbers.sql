-- needs: number_fields
SELECT source, line_no, column_name, value, target_type FROM number_fields WHERE overflows
