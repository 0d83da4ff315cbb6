-- needs: contracts, invoices
WITH firsts AS (
    SELECT *, (last_day(startdate) + 1) + startdate::TIME AS first_due FROM contracts
), expected AS (
    SELECT rentalcontractid, due::DATE AS due_month, 1 AS wanted
    FROM (
        SELECT *, unnest(generate_series(first_due, greatest(first_due, '2026-01-01'), INTERVAL 1 MONTH)) AS due
        FROM firsts
    )
    WHERE due = first_due OR due < '2026-01-01' AND (enddate IS NULL OR due < enddate)
), billed AS (
    SELECT rentalcontractid, date_trunc('month', invoiceduedate)::DATE AS due_month, count(*) AS n
    FROM invoices
    SEMI JOIN contracts USING (rentalcontractid)
    GROUP BY ALL
)
SELECT rentalcontractid, due_month, coalesce(n, 0) AS invoices,
    CASE WHEN wanted IS NULL THEN 'unexpected' WHEN n IS NULL THEN 'missing' ELSE 'billed_twice' END AS problem
FROM expected
FULL JOIN billed USING (rentalcontractid, due_month)
WHERE n IS DISTINCT FROM wanted
