-- needs: units, contracts, invoices
SELECT
    CASE grouping(facilityid, due_year, due_month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'facility' ELSE 'total'
    END AS level,
    facilityid, due_year, due_month, count(*) AS invoices,
    coalesce(sum(invoiceamount), 0)::DECIMAL(20, 2) AS billed,
    coalesce(sum(invoicebalance), 0)::DECIMAL(20, 2) AS outstanding
FROM (SELECT *, year(invoiceduedate)::INT AS due_year, month(invoiceduedate)::INT AS due_month FROM invoices)
LEFT JOIN contracts USING (rentalcontractid)
LEFT JOIN units USING (unitid)
GROUP BY ROLLUP (facilityid, due_year, due_month)
HAVING count(*) > 0
