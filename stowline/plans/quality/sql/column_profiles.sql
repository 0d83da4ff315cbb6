-- needs: white_space
WITH lines AS (
    SELECT 'unit_export' AS source, coalesce(COLUMNS(* EXCLUDE (line_no)), '') FROM unit_export
    UNION ALL BY NAME
    SELECT 'rent_roll' AS source, coalesce(COLUMNS(* EXCLUDE (line_no)), '') FROM rent_roll
), counted AS (
    SELECT source, column_name, nullif(text, '') AS value, count(*) AS n
    FROM (UNPIVOT lines ON COLUMNS(* EXCLUDE (source)) INTO NAME column_name VALUE text)
    GROUP BY ALL
), fields AS (
    SELECT 'unit_export' AS source, column_name FROM (DESCRIBE unit_export)
    UNION ALL
    SELECT 'rent_roll', column_name FROM (DESCRIBE rent_roll)
)
SELECT source, column_name,
    coalesce(sum(n), 0)::BIGINT AS lines,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS missing,
    coalesce(sum(n) FILTER (value <> trim(value, (FROM white_space))), 0)::BIGINT AS padded,
    count(value) AS distinct_values,
    max(length(value))::INT AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM fields
LEFT JOIN counted USING (source, column_name)
WHERE column_name <> 'line_no'
GROUP BY source, column_name
