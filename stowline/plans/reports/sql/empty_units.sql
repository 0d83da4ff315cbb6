-- needs: facilities, units, lettings
WITH ended AS (
    SELECT unitid, max(enddate) AS vacant_since FROM lettings WHERE enddate <= '2026-01-01' GROUP BY unitid
)
SELECT unitid, name AS facility_name, number, unittype, unitwidth, unitlength, monthlyrent, vacant_since,
    (DATE '2026-01-01' - vacant_since::DATE)::INT AS days_vacant
FROM units
LEFT JOIN facilities USING (facilityid)
LEFT JOIN ended USING (unitid)
WHERE unitid NOT IN (SELECT unitid FROM lettings WHERE startdate <= '2026-01-01' AND until > '2026-01-01')
