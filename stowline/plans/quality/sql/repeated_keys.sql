WITH cells(table_name, column_name, value, whole_row) AS (
    SELECT 'stored_facility', 'facilityid', facilityid::VARCHAR, t::VARCHAR FROM stored_facility AS t
    UNION ALL SELECT 'stored_facility', 'name', name, t::VARCHAR FROM stored_facility AS t
    UNION ALL SELECT 'stored_unit', 'unitid', unitid::VARCHAR, t::VARCHAR FROM stored_unit AS t
    UNION ALL SELECT 'stored_tenant', 'tenantid', tenantid::VARCHAR, t::VARCHAR FROM stored_tenant AS t
    UNION ALL
    SELECT 'stored_contract', 'rentalcontractid', rentalcontractid::VARCHAR, t::VARCHAR FROM stored_contract AS t
    UNION ALL SELECT 'stored_invoice', 'invoiceid', invoiceid::VARCHAR, t::VARCHAR FROM stored_invoice AS t
)
SELECT table_name, column_name, value, count(*) AS occurrences, count(DISTINCT whole_row) AS distinct_rows
FROM cells
GROUP BY ALL
HAVING count(*) > 1
