-- needs: facilities, units, tenants, contracts
SELECT rentalcontractid, name AS facility_name, number AS unit_number, firstname AS first_name, lastname AS last_name,
    phone, email, strftime(startdate, '%Y-%m-%d') AS rent_start_date, strftime(enddate, '%Y-%m-%d') AS rent_end_date,
    monthlyrent AS monthly_rent, currentamountowed AS current_rent_owed
FROM contracts
LEFT JOIN units USING (unitid)
LEFT JOIN facilities USING (facilityid)
LEFT JOIN tenants USING (tenantid)
