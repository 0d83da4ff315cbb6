-- needs: units, contracts, invoices
SELECT (SELECT coalesce(max(invoiceid), 0) FROM invoices) + row_number() OVER (ORDER BY rentalcontractid) AS invoiceid,
    rentalcontractid, DATE '2026-01-01' + startdate::TIME AS invoiceduedate,
    monthlyrent AS invoiceamount, monthlyrent AS invoicebalance
FROM contracts
LEFT JOIN units USING (unitid)
WHERE startdate < '2026-01-01'
    AND (enddate IS NULL OR enddate > invoiceduedate)
    AND rentalcontractid NOT IN (
        SELECT i.rentalcontractid FROM invoices AS i WHERE date_trunc('month', i.invoiceduedate) = '2026-01-01'
    )
