-- needs: readable_rentals, keyed_contracts
WITH billed AS (
    SELECT u.facility_name, u.unit_number, count(*) AS invoices,
        count(*) FILTER (r.facility_name IS DISTINCT FROM u.facility_name) AS foreign_invoices,
        count(*) FILTER (first_due_date IS NULL) AS undated_invoices,
        min(first_due_date) AS first_due, max(first_due_date) AS last_due,
        coalesce(sum(owed_money), 0)::DECIMAL(20, 2) AS total_balance
    FROM (SELECT DISTINCT facility_name, unit_number FROM keyed_units) AS u
    JOIN readable_rentals AS r ON r.unit_number = u.unit_number
    GROUP BY ALL
)
SELECT rentalcontractid, unit_number::VARCHAR AS number, monthlyrent AS invoiceamount,
    invoices, foreign_invoices, undated_invoices, first_due, last_due, total_balance
FROM keyed_contracts
JOIN billed USING (facility_name, unit_number)
