-- needs: file_records
SELECT file_id, record_no, row_number() OVER (ORDER BY file_id, record_no) AS id, delivery_id,
    nullif(fields[list_position(header, 'facilityName')], '') AS facility_name,
    nullif(fields[list_position(header, 'unitNumber')], '') AS unit_number,
    nullif(fields[list_position(header, 'firstName')], '') AS first_name,
    nullif(fields[list_position(header, 'lastName')], '') AS last_name,
    nullif(fields[list_position(header, 'phone')], '') AS phone,
    nullif(fields[list_position(header, 'email')], '') AS email,
    nullif(fields[list_position(header, 'rentStartDate')], '') AS rent_start_date,
    nullif(fields[list_position(header, 'rentEndDate')], '') AS rent_end_date,
    nullif(fields[list_position(header, 'monthlyRent')], '') AS monthly_rent,
    nullif(fields[list_position(header, 'currentRentOwed')], '') AS current_rent_owed
FROM file_records
WHERE kind = 'rent_roll' AND record_no > 0
