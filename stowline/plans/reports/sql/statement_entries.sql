-- needs: contracts, invoices
SELECT invoiceid, tenantid, row_number() OVER so_far AS entry_no,
    rentalcontractid, invoiceduedate, invoiceamount, invoicebalance,
    (sum(coalesce(invoiceamount, 0)) OVER so_far)::DECIMAL(20, 2) AS running_billed,
    (sum(coalesce(invoicebalance, 0)) OVER so_far)::DECIMAL(20, 2) AS running_balance
FROM invoices
JOIN contracts USING (rentalcontractid)
WINDOW so_far AS (PARTITION BY tenantid ORDER BY invoiceduedate, invoiceid)
