-- needs: units, contracts, invoices
SELECT facilityid, count(*) AS open_invoices,
    sum(if(due >= '2026-01', invoicebalance, 0))::DECIMAL(20, 2) AS not_due,
    sum(if(due = '2025-12', invoicebalance, 0))::DECIMAL(20, 2) AS due_this_month,
    sum(if(due = '2025-11', invoicebalance, 0))::DECIMAL(20, 2) AS one_month,
    sum(if(due = '2025-10', invoicebalance, 0))::DECIMAL(20, 2) AS two_months,
    sum(if(due < '2025-10', invoicebalance, 0))::DECIMAL(20, 2) AS older,
    sum(invoicebalance)::DECIMAL(20, 2) AS total_open
FROM (SELECT *, strftime(invoiceduedate, '%Y-%m') AS due FROM invoices WHERE invoicebalance > 0)
JOIN contracts USING (rentalcontractid)
JOIN units USING (unitid)
GROUP BY facilityid
