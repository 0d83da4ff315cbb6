-- Every text in an amount field, as a number and as money.
-- needs: white_space, rental_lines
WITH texts AS (
    SELECT text, trim(text, (FROM white_space)) AS bare
    FROM (SELECT monthly_rent AS text FROM rental_lines UNION SELECT current_rent_owed FROM rental_lines)
    WHERE text <> ''
)
SELECT text,
    CASE
        WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(bare AS DOUBLE))
        THEN try_cast(bare AS DOUBLE)
    END AS amount,
    CASE WHEN abs(amount) < 0.001 THEN 0 ELSE try_cast(amount::VARCHAR AS DECIMAL(10, 2)) END::DECIMAL(10, 2) AS money,
    amount IS NULL AND lower(bare) <> 'nan' AS unreadable
FROM texts
