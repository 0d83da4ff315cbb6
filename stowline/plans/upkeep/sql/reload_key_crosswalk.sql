-- needs: facilities, units, tenants, contracts
-- needs: readable_units=accepted_units, readable_rentals=accepted_rentals, facility_table, keyed_contracts
WITH named_units AS (
    FROM units LEFT JOIN facilities USING (facilityid)
), stored(table_name, old_key, identity) AS (
    SELECT 'facility', facilityid, [name] FROM facilities
    UNION ALL SELECT 'unit', unitid, [name, number] FROM named_units
    UNION ALL SELECT 'tenant', tenantid, [firstname, lastname, email, phone] FROM tenants
    UNION ALL
    SELECT 'rental_contract', rentalcontractid, [name, number, startdate::VARCHAR]
    FROM contracts
    LEFT JOIN named_units USING (unitid)
), reloaded(table_name, row_key, identity) AS (
    SELECT 'facility', facilityid, [name] FROM facility_table
    UNION ALL SELECT 'unit', unitid, [facility_name, unit_number::VARCHAR] FROM keyed_units
    UNION ALL SELECT 'tenant', tenantid, [firstname, lastname, email, phone] FROM keyed_tenants
    UNION ALL
    SELECT 'rental_contract', rentalcontractid, [facility_name, unit_number::VARCHAR, startdate::VARCHAR]
    FROM keyed_contracts
)
SELECT s.table_name, old_key, min(row_key) AS new_key, count(row_key) AS matches
FROM stored AS s
LEFT JOIN reloaded AS r ON r.table_name = s.table_name AND r.identity IS NOT DISTINCT FROM s.identity
GROUP BY ALL
