-- needs: keyed_contracts
SELECT rentalcontractid, date_diff('month', startdate, due)::INT AS invoice_no,
    due AS invoiceduedate, monthlyrent AS invoiceamount
FROM (
    SELECT *, unnest(generate_series(first_due_date, greatest(first_due_date, '2026-07-01'), INTERVAL 1 MONTH)) AS due
    FROM keyed_contracts
    WHERE startdate IS NOT NULL
)
WHERE due = first_due_date OR due < '2026-07-01' AND (enddate IS NULL OR due < enddate)
