-- needs: file_records
WITH counted AS (
    SELECT file_id, any_value(header) AS header, count(*) - 1 AS records,
        count(*) FILTER (len(fields) < len(header)) AS short_records,
        count(*) FILTER (len(fields) > len(header)) AS long_records
    FROM file_records
    GROUP BY file_id
), files AS (
    SELECT *,
        CASE kind
            WHEN 'unit' THEN ['facilityName', 'unitNumber', 'unitSize', 'unitType']
            WHEN 'rent_roll' THEN [
                'facilityName', 'unitNumber', 'firstName', 'lastName', 'phone', 'email',
                'rentStartDate', 'rentEndDate', 'monthlyRent', 'currentRentOwed'
            ]
            ELSE []
        END AS expected
    FROM export_files
)
SELECT file_id,
    coalesce(records, 0) AS records,
    coalesce(short_records, 0) AS short_records,
    coalesce(long_records, 0) AS long_records,
    len([name FOR name IN expected IF NOT list_contains(coalesce(header, []), name)])::INT AS missing_columns,
    len([name FOR name IN coalesce(header, []) IF NOT list_contains(expected, name)])::INT AS extra_columns,
    starts_with(csv_text, chr(65279)) AS has_bom,
    nullif(min(file_id) OVER (PARTITION BY delivery_id, kind, csv_text), file_id) AS copy_of
FROM files
LEFT JOIN counted USING (file_id)
