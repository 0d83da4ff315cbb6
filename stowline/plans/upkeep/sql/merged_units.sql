-- needs: units, offered_units
SELECT *, 'kept' AS action FROM units ANTI JOIN offered_units USING (facilityid, number)
UNION ALL
SELECT unitid, facilityid, number, o.unitwidth, o.unitlength, o.unitheight, o.unittype,
    coalesce(o.monthlyrent, s.monthlyrent) AS rent,
    if(
        (o.unitwidth, o.unitlength, o.unitheight, o.unittype, rent)
            IS DISTINCT FROM (s.unitwidth, s.unitlength, s.unitheight, s.unittype, s.monthlyrent),
        'updated', 'unchanged'
    )
FROM units AS s
JOIN offered_units AS o USING (facilityid, number)
UNION ALL
SELECT (SELECT coalesce(max(unitid), 0) FROM units) + row_number() OVER (ORDER BY facility_name, unit_number),
    facilityid, number, unitwidth, unitlength, unitheight, unittype, monthlyrent, 'inserted'
FROM offered_units
ANTI JOIN units USING (facilityid, number)
