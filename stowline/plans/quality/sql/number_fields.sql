-- Every non-empty numeric field of both exports, and how it fails, if it does.
-- needs: white_space, amount_texts
SELECT source, line_no, 'unit_number' AS column_name, unit_number AS value, 'int' AS target_type,
    NOT well_formed OR try_cast(bare AS INT) IS NULL AS unreadable,
    well_formed AND try_cast(bare AS INT) IS NULL AS overflows
FROM (
    SELECT *, regexp_full_match(bare, '[+-]?[0-9]+') AS well_formed
    FROM (
        SELECT 'unit_export' AS source, line_no, unit_number, trim(unit_number, (FROM white_space)) AS bare
        FROM unit_export
        UNION ALL
        SELECT 'rent_roll', line_no, unit_number, trim(unit_number, (FROM white_space)) FROM rent_roll
    )
)
WHERE unit_number <> ''
UNION ALL
SELECT 'rent_roll', line_no, column_name, text, 'decimal(10,2)', unreadable, amount IS NOT NULL AND money IS NULL
FROM rent_roll UNPIVOT (text FOR column_name IN (monthly_rent, current_rent_owed))
JOIN amount_texts USING (text)
