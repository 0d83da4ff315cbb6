-- needs: orphaned_rows
WITH sound_units AS (
    FROM units SEMI JOIN facilities USING (facilityid)
), sound_contracts AS (
    FROM contracts SEMI JOIN sound_units USING (unitid) SEMI JOIN tenants USING (tenantid)
), removed(table_name, row_key) AS (
    SELECT 'stored_unit', unitid FROM units ANTI JOIN sound_units USING (unitid)
    UNION ALL
    SELECT 'stored_contract', rentalcontractid FROM contracts ANTI JOIN sound_contracts USING (rentalcontractid)
    UNION ALL SELECT 'stored_invoice', invoiceid FROM invoices ANTI JOIN sound_contracts USING (rentalcontractid)
)
SELECT DISTINCT table_name, row_key, if(missing_key IS NULL, 'removed_parent', 'missing_parent') AS cause
FROM removed
LEFT JOIN orphaned_rows USING (table_name, row_key)
