-- needs: facility_table, unit_table, tenant_table
WITH cells(table_name, column_name, row_key, value, allowed_length) AS (
    SELECT 'facility', 'name', facilityid, name, 100 FROM facility_table
    UNION ALL SELECT 'unit', 'number', unitid, number, 10 FROM unit_table
    UNION ALL SELECT 'unit', 'unittype', unitid, unittype, 20 FROM unit_table
    UNION ALL SELECT 'tenant', 'firstname', tenantid, firstname, 50 FROM tenant_table
    UNION ALL SELECT 'tenant', 'lastname', tenantid, lastname, 50 FROM tenant_table
    UNION ALL SELECT 'tenant', 'email', tenantid, email, 100 FROM tenant_table
    UNION ALL SELECT 'tenant', 'phone', tenantid, phone, 20 FROM tenant_table
)
SELECT table_name, column_name, row_key, value, length(value)::INT AS value_length, allowed_length,
    max(length(value)::INT) OVER (PARTITION BY table_name, column_name) AS longest
FROM cells
QUALIFY length(value) > allowed_length
