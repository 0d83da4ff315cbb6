-- needs: keyed_units, facility_table
SELECT unitid, facilityid, unit_number::VARCHAR AS number, unitwidth, unitlength, unitheight,
    unit_type AS unittype, rent_money AS monthlyrent
FROM keyed_units
JOIN facility_table ON name = facility_name
