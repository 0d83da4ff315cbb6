-- needs: white_space
WITH names AS (
    SELECT facility_name, count(*) FILTER (is_unit) AS unit_lines, count(*) FILTER (NOT is_unit) AS roll_lines,
        regexp_replace(lower(trim(facility_name, (FROM white_space))), '[\t-\r\x{85}\p{Z}]+', ' ', 'g') AS form
    FROM (SELECT facility_name, true AS is_unit FROM unit_export UNION ALL SELECT facility_name, false FROM rent_roll)
    WHERE facility_name <> ''
    GROUP BY facility_name
), near AS (
    -- levenshtein() counts bytes, so it only preselects; one edit leaves all before and after one place equal.
    SELECT a.facility_name, b.facility_name AS suggested_name, (a.form <> b.form)::INT AS distance
    FROM names AS a
    JOIN names AS b ON levenshtein(a.form, b.form) <= 4
    WHERE a.unit_lines = 0 AND b.unit_lines > 0 AND list_bool_or([
        left(a.form, i) = left(b.form, i)
            AND (a.form[i + 2:] IN (b.form[i + 1:], b.form[i + 2:]) OR a.form[i + 1:] = b.form[i + 2:])
        FOR i IN range(length(a.form) + 1)
    ])
    QUALIFY row_number() OVER (PARTITION BY a.facility_name ORDER BY distance, b.unit_lines DESC, b.facility_name) = 1
)
SELECT facility_name, roll_lines, suggested_name, distance
FROM names
LEFT JOIN near USING (facility_name)
WHERE unit_lines = 0
