-- needs: number_fields
SELECT source, line_no, column_name, value FROM number_fields WHERE unreadable
