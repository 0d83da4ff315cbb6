-- needs: keyed_contracts
SELECT rentalcontractid, unitid, tenantid, startdate, enddate, currentamountowed FROM keyed_contracts
