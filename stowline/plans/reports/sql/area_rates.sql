-- needs: units
SELECT facilityid, kind AS unittype, count(*) AS units, sum(area) AS total_area,
    sum(monthlyrent)::DECIMAL(20, 2) AS total_rent,
    total_rent / total_area AS mean_rate,
    median(monthlyrent / area) AS median_rate,
    mean_rate / (sum(total_rent) OVER same_type / sum(total_area) OVER same_type) AS price_index
FROM (SELECT *, coalesce(unittype, '') AS kind, unitwidth * unitlength AS area FROM units)
WHERE unitwidth > 0 AND isfinite(unitwidth) AND unitlength > 0 AND isfinite(unitlength) AND monthlyrent > 0
GROUP BY facilityid, kind
WINDOW same_type AS (PARTITION BY kind)
