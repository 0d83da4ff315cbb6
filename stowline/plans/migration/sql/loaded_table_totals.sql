-- Rows, highest key and money of the five tables when they are built from accepted lines only.
-- needs: readable_units=accepted_units, readable_rentals=accepted_rentals
-- needs: facility_table, unit_table, tenant_table, contract_table, invoice_table
SELECT 'facility' AS table_name, count(*) AS row_count, coalesce(max(facilityid), 0) AS max_id,
    NULL::DECIMAL(38, 2) AS total_amount
FROM facility_table
UNION ALL
SELECT 'unit', count(*), coalesce(max(unitid), 0), coalesce(sum(monthlyrent), 0) FROM unit_table
UNION ALL
SELECT 'tenant', count(*), coalesce(max(tenantid), 0), NULL FROM tenant_table
UNION ALL
SELECT 'rental_contract', count(*), coalesce(max(rentalcontractid), 0), coalesce(sum(currentamountowed), 0)
FROM contract_table
UNION ALL
SELECT 'rental_invoice', count(*), coalesce(max(invoiceid), 0), coalesce(sum(invoicebalance), 0) FROM invoice_table
