-- needs: white_space, file_records
WITH cells AS (
    SELECT file_id, column_no::INT AS column_no, header[column_no] AS column_name,
        CASE
            WHEN record_no > 0
                AND fields[column_no] NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')
            THEN trim(fields[column_no], (FROM white_space))
        END AS bare
    FROM (SELECT *, generate_subscripts(header, 1) AS column_no FROM file_records)
)
SELECT file_id, column_no, column_name,
    CASE
        WHEN count(bare) = 0 THEN 'empty'
        WHEN count(try_cast(regexp_extract(bare, '^[+-]?[0-9]+$') AS BIGINT)) = count(bare) THEN 'bigint'
        WHEN bool_and(regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(bare) AS value_count,
    count(*) - 1 - count(bare) AS missing_count
FROM cells
GROUP BY file_id, column_no, column_name
