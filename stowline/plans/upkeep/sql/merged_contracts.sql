-- needs: contracts, merged_units, appended_tenants
WITH keyed AS (
    SELECT line_no, min(unitid) AS unitid, min(tenantid) AS tenantid, startdate, enddate, owed_money
    FROM accepted_rentals AS r
    JOIN offered_units USING (facility_name, unit_number)
    JOIN merged_units USING (facilityid, number)
    JOIN appended_tenants AS t
        ON [t.firstname, t.lastname, t.email, t.phone]
            IS NOT DISTINCT FROM [r.firstname, r.lastname, r.email, r.clean_phone]
    WHERE startdate IS NOT NULL
    GROUP BY ALL
), offered AS (
    SELECT * FROM keyed QUALIFY line_no = max(line_no) OVER (PARTITION BY unitid, startdate)
)
SELECT *, 'kept' AS action FROM contracts ANTI JOIN offered USING (unitid, startdate)
UNION ALL
SELECT rentalcontractid, unitid, s.tenantid, startdate, o.enddate, owed_money,
    if((o.enddate, owed_money) IS DISTINCT FROM (s.enddate, currentamountowed), 'updated', 'unchanged')
FROM contracts AS s
JOIN offered AS o USING (unitid, startdate)
UNION ALL
SELECT (SELECT coalesce(max(rentalcontractid), 0) FROM contracts) + row_number() OVER (ORDER BY line_no),
    unitid, tenantid, startdate, enddate, owed_money, 'inserted'
FROM offered
ANTI JOIN contracts USING (unitid, startdate)
