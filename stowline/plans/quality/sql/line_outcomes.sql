-- needs: readable_units=accepted_units, readable_rentals=accepted_rentals, keyed_contracts
SELECT line_no, coalesce(reason, if(rent_start_date IS NULL, 'undated', 'loaded')) AS outcome,
    min(rentalcontractid) AS first_contractid, max(rentalcontractid) AS last_contractid
FROM screened_rentals
LEFT JOIN keyed_contracts USING (line_no)
GROUP BY ALL
