-- needs: readable_units=accepted_units, readable_rentals=accepted_rentals
-- needs: facility_table, unit_table, tenant_table, contract_table, invoice_table
SELECT invoiceid, rentalcontractid, tenantid, unitid, facilityid, name AS facility_name,
    number, unitwidth, unitlength, unitheight, unittype, firstname, lastname, email, phone,
    startdate, enddate, currentamountowed, invoiceduedate, invoiceamount, invoicebalance
FROM invoice_table
JOIN contract_table USING (rentalcontractid)
JOIN tenant_table USING (tenantid)
JOIN unit_table USING (unitid)
JOIN facility_table USING (facilityid)
