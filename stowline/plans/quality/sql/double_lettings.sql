-- needs: contracts
SELECT a.rentalcontractid AS first_contractid, b.rentalcontractid AS second_contractid, a.unitid,
    greatest(a.startdate, b.startdate) AS overlap_start, least(a.enddate, b.enddate) AS overlap_end,
    a.tenantid = b.tenantid AS same_tenant
FROM contracts AS a
JOIN contracts AS b ON a.unitid = b.unitid AND a.rentalcontractid < b.rentalcontractid
WHERE overlap_end IS NULL OR overlap_start < overlap_end
