-- needs: keyed_contracts
SELECT rentalcontractid AS invoiceid, rentalcontractid, first_due_date AS invoiceduedate,
    monthlyrent AS invoiceamount, currentamountowed AS invoicebalance
FROM keyed_contracts
