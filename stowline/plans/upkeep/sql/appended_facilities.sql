-- needs: facilities, accepted_units
SELECT *, false AS is_new FROM facilities
UNION ALL
SELECT (SELECT coalesce(max(facilityid), 0) FROM facilities) + row_number() OVER (ORDER BY name), name, true
FROM (SELECT facility_name AS name FROM accepted_units WHERE name IS NOT NULL EXCEPT SELECT name FROM facilities)
