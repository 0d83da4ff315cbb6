-- needs: facility_table, unit_table, tenant_table, contract_table, invoice_table
WITH required(table_name, column_name) AS (
    SELECT 'facility', unnest(['facilityid', 'name'])
    UNION ALL SELECT 'unit', unnest(['unitid', 'facilityid', 'number'])
    UNION ALL SELECT 'tenant', 'tenantid'
    UNION ALL SELECT 'rental_contract', unnest(['rentalcontractid', 'unitid', 'tenantid', 'startdate'])
    UNION ALL SELECT 'rental_invoice', unnest(['invoiceid', 'rentalcontractid', 'invoiceduedate'])
), flags AS (
    SELECT 'facility' AS table_name, facilityid AS row_key, COLUMNS(*) IS NULL FROM facility_table
    UNION ALL BY NAME SELECT 'unit' AS table_name, unitid AS row_key, COLUMNS(*) IS NULL FROM unit_table
    UNION ALL BY NAME SELECT 'tenant' AS table_name, tenantid AS row_key, COLUMNS(*) IS NULL FROM tenant_table
    UNION ALL BY NAME
    SELECT 'rental_contract' AS table_name, rentalcontractid AS row_key, COLUMNS(*) IS NULL FROM contract_table
    UNION ALL BY NAME
    SELECT 'rental_invoice' AS table_name, invoiceid AS row_key, COLUMNS(*) IS NULL FROM invoice_table
), cells AS (
    UNPIVOT flags ON COLUMNS(* EXCLUDE (table_name, row_key)) INTO NAME column_name VALUE is_null
)
SELECT table_name, column_name, count(row_key) AS rows_checked,
    count(*) FILTER (is_null) AS null_rows, min(row_key) FILTER (is_null) AS first_key
FROM required
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
