-- An end that nothing covers opens a gap, and the unit's next start closes it.
-- needs: lettings
SELECT a.unitid, a.enddate AS gap_start, min(b.startdate) AS gap_end,
    (gap_end::DATE - a.enddate::DATE)::INT AS gap_days
FROM lettings AS a
JOIN lettings AS b ON b.unitid = a.unitid AND b.until > a.enddate
GROUP BY a.unitid, a.enddate
HAVING min(b.startdate) > a.enddate
