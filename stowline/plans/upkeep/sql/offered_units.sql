-- What the exports say of each unit: its last description and its last stated rent.
-- needs: accepted_units, accepted_rentals, appended_facilities
SELECT facility_name, unit_number,
    (SELECT min(facilityid) FROM appended_facilities WHERE name = facility_name) AS facilityid,
    unit_number::VARCHAR AS number, unitwidth, unitlength, unitheight, unit_type AS unittype, monthlyrent
FROM accepted_units
LEFT JOIN (
    SELECT facility_name, unit_number, arg_max(rent_money, line_no) AS monthlyrent
    FROM accepted_rentals
    WHERE monthly_rent IS NOT NULL
    GROUP BY ALL
) USING (facility_name, unit_number)
WHERE facility_name IS NOT NULL AND unit_number IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY facility_name, unit_number)
