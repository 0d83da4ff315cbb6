-- needs: loaded_invoice_details
SELECT f.facilityid, f.name,
    (SELECT count(*) FROM unit_table AS u WHERE u.facilityid = f.facilityid) AS units,
    count(DISTINCT rentalcontractid) AS contracts,
    count(DISTINCT tenantid) AS tenants,
    count(invoiceid) AS invoices,
    coalesce(sum(invoiceamount), 0)::DECIMAL(20, 2) AS total_invoiced,
    coalesce(sum(invoicebalance), 0)::DECIMAL(20, 2) AS total_balance
FROM facility_table AS f
LEFT JOIN loaded_invoice_details AS d ON d.facilityid = f.facilityid
GROUP BY f.facilityid, f.name
