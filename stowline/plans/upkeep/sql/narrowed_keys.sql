-- needs: pruned_keys
WITH stored(table_name, old_key, parent_table, parent, tenant) AS (
    SELECT 'stored_facility', facilityid, NULL, NULL::BIGINT, NULL::BIGINT FROM facilities
    UNION ALL SELECT 'stored_unit', unitid, 'stored_facility', facilityid, NULL FROM units
    UNION ALL SELECT 'stored_tenant', tenantid, NULL, NULL, NULL FROM tenants
    UNION ALL SELECT 'stored_contract', rentalcontractid, 'stored_unit', unitid, tenantid FROM contracts
    UNION ALL SELECT 'stored_invoice', invoiceid, 'stored_contract', rentalcontractid, NULL FROM invoices
), kept AS (
    SELECT table_name, old_key, row_number() OVER (PARTITION BY table_name ORDER BY old_key)::INT AS new_key
    FROM stored
    ANTI JOIN (SELECT table_name, row_key AS old_key FROM pruned_keys) USING (table_name, old_key)
)
SELECT s.table_name, s.old_key,
    greatest(s.old_key, parent, tenant) > 2147483647 OR least(s.old_key, parent, tenant) < -2147483648 AS too_wide,
    own.new_key,
    if(own.new_key IS NULL, NULL, above.new_key) AS new_parent_key,
    if(own.new_key IS NULL, NULL, holder.new_key) AS new_tenant_key
FROM stored AS s
LEFT JOIN kept AS own ON own.table_name = s.table_name AND own.old_key = s.old_key
LEFT JOIN kept AS above ON above.table_name = parent_table AND above.old_key = parent
LEFT JOIN kept AS holder ON holder.table_name = 'stored_tenant' AND holder.old_key = tenant
