-- needs: file_records
SELECT file_id, record_no, row_number() OVER (ORDER BY file_id, record_no) AS id, delivery_id,
    nullif(fields[list_position(header, 'facilityName')], '') AS facility_name,
    nullif(fields[list_position(header, 'unitNumber')], '') AS unit_number,
    nullif(fields[list_position(header, 'unitSize')], '') AS unit_size,
    nullif(fields[list_position(header, 'unitType')], '') AS unit_type
FROM file_records
WHERE kind = 'unit' AND record_no > 0
