-- needs: invoices, merged_contracts
WITH rows_after(table_name, row_key, action, amount) AS (
    SELECT 'facility', facilityid, if(is_new, 'inserted', 'kept'), NULL FROM appended_facilities
    UNION ALL SELECT 'unit', unitid, action, monthlyrent FROM merged_units
    UNION ALL SELECT 'tenant', tenantid, if(is_new, 'inserted', 'kept'), NULL FROM appended_tenants
    UNION ALL SELECT 'rental_contract', rentalcontractid, action, currentamountowed FROM merged_contracts
    UNION ALL SELECT 'rental_invoice', invoiceid, 'kept', invoiceamount FROM invoices
    UNION ALL
    SELECT 'rental_invoice', (SELECT coalesce(max(invoiceid), 0) FROM invoices) + row_number() OVER (),
        'inserted', monthlyrent
    FROM merged_contracts AS c
    JOIN merged_units USING (unitid)
    WHERE c.action = 'inserted'
)
SELECT table_name,
    count(*) FILTER (action <> 'inserted') AS rows_before,
    count(*) FILTER (action = 'inserted') AS inserted,
    count(*) FILTER (action = 'updated') AS updated,
    count(row_key) AS rows_after,
    coalesce(max(row_key), 0) AS max_id,
    if(table_name IN ('facility', 'tenant'), NULL, coalesce(sum(amount), 0))::DECIMAL(20, 2) AS total_amount
FROM unnest(['facility', 'unit', 'tenant', 'rental_contract', 'rental_invoice']) AS tables(table_name)
LEFT JOIN rows_after USING (table_name)
GROUP BY table_name
