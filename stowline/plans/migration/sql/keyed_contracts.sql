-- One contract per dated line, matching tenant and matching unit.
-- needs: readable_rentals, keyed_tenants, keyed_units
SELECT r.batch, row_number() OVER (PARTITION BY r.batch ORDER BY line_no, tenantid, unitid) AS rentalcontractid,
    unitid, tenantid, startdate, enddate, owed_money AS currentamountowed,
    line_no, first_due_date, u.rent_money AS monthlyrent, r.facility_name, r.unit_number
FROM readable_rentals AS r
JOIN keyed_tenants AS t
    ON t.batch = r.batch
    AND t.firstname IS NOT DISTINCT FROM r.firstname
    AND t.lastname IS NOT DISTINCT FROM r.lastname
    AND t.email IS NOT DISTINCT FROM r.email
LEFT JOIN keyed_units AS u ON u.batch = r.batch AND u.facility_name = r.facility_name AND u.unit_number = r.unit_number
WHERE rent_start_date IS NOT NULL
