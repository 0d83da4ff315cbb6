-- needs: contracts, invoices
SELECT rentalcontractid, currentamountowed, count(invoiceid) AS invoices,
    coalesce(sum(invoicebalance), 0)::DECIMAL(20, 2) AS invoice_balance,
    (currentamountowed - invoice_balance)::DECIMAL(20, 2) AS difference,
    CASE
        WHEN currentamountowed IS NULL THEN 'no_amount'
        WHEN count(invoiceid) = 0 THEN 'no_invoices'
        WHEN difference = 0 THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM contracts
LEFT JOIN invoices USING (rentalcontractid)
GROUP BY rentalcontractid, currentamountowed
