SELECT write_no::INT AS write_no, write_no = 4 AS refused, count(invoiceid) AS row_count,
    coalesce(sum(invoicebalance), 0)::DECIMAL(20, 2) AS total_balance
FROM range(1, 6) AS writes(write_no)
LEFT JOIN stored_invoice
    ON CASE write_no WHEN 1 THEN invoiceduedate < '2025-01-01' WHEN 5 THEN invoicebalance > 0 ELSE true END
GROUP BY write_no
