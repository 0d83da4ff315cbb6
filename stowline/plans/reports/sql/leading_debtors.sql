-- needs: units, tenants, contracts
WITH debts AS (
    SELECT facilityid, tenantid, sum(currentamountowed)::DECIMAL(20, 2) AS total_owed, count(*) AS held
    FROM contracts
    JOIN units USING (unitid)
    GROUP BY ALL
)
SELECT facilityid, (row_number() OVER (PARTITION BY facilityid ORDER BY total_owed DESC, tenantid))::INT AS debt_rank,
    tenantid, total_owed, held AS contracts, firstname, lastname, email, phone
FROM debts
LEFT JOIN tenants USING (tenantid)
WHERE total_owed > 0
QUALIFY debt_rank <= 10
