-- needs: units, lettings
WITH unit_months AS (
    SELECT facilityid, unitid, unnest(generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS moment
    FROM units
)
SELECT facilityid, moment::DATE AS month_start, count(DISTINCT unitid) AS units,
    count(DISTINCT unitid) FILTER (startdate <= moment AND moment < until) AS occupied_units,
    occupied_units / count(DISTINCT unitid) AS occupancy,
    count(*) FILTER (date_trunc('month', startdate) = moment) AS move_ins,
    count(*) FILTER (date_trunc('month', enddate) = moment) AS move_outs
FROM unit_months
LEFT JOIN lettings USING (unitid)
GROUP BY facilityid, moment
