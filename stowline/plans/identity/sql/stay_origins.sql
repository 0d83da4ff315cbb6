-- needs: contracts
WITH RECURSIVE preceded AS (
    SELECT b.rentalcontractid, b.startdate,
        first(a.rentalcontractid ORDER BY a.enddate DESC, a.rentalcontractid) AS prior
    FROM contracts AS b
    LEFT JOIN contracts AS a
        ON a.tenantid = b.tenantid AND a.unitid <> b.unitid AND a.enddate > a.startdate
        AND b.startdate BETWEEN a.enddate AND a.enddate + INTERVAL 168 HOURS
    GROUP BY b.rentalcontractid, b.startdate
), stays(rentalcontractid, predecessor_id, origin_id, transfers, tenant_since) AS (
    SELECT rentalcontractid, prior, rentalcontractid, 0, startdate FROM preceded WHERE prior IS NULL
    UNION ALL
    SELECT preceded.rentalcontractid, prior, origin_id, transfers + 1, tenant_since
    FROM preceded
    JOIN stays ON stays.rentalcontractid = prior
)
SELECT * FROM stays
