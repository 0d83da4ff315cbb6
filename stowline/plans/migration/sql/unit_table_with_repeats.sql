-- needs: readable_units, unit_rents, facility_table
SELECT row_number() OVER (ORDER BY facility_name, unit_number, line_no, rent_line) AS unitid,
    facilityid, unit_number::VARCHAR AS number, unitwidth, unitlength, unitheight,
    unit_type AS unittype, rent_money AS monthlyrent, line_no
FROM readable_units
LEFT JOIN unit_rents USING (facility_name, unit_number)
JOIN facility_table ON name = facility_name
WHERE unit_number IS NOT NULL
