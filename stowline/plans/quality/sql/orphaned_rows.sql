-- needs: facilities, units, tenants, contracts, invoices
SELECT 'stored_unit' AS table_name, 'facilityid' AS column_name, unitid AS row_key, facilityid AS missing_key
FROM units ANTI JOIN facilities USING (facilityid)
UNION ALL
SELECT 'stored_contract', 'unitid', rentalcontractid, unitid FROM contracts ANTI JOIN units USING (unitid)
UNION ALL
SELECT 'stored_contract', 'tenantid', rentalcontractid, tenantid FROM contracts ANTI JOIN tenants USING (tenantid)
UNION ALL
SELECT 'stored_invoice', 'rentalcontractid', invoiceid, rentalcontractid
FROM invoices ANTI JOIN contracts USING (rentalcontractid)
