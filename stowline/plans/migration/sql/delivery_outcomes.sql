-- needs: unit_lines=delivered_unit_lines, rental_lines=delivered_rental_lines
-- needs: screened_units, screened_rentals, keyed_contracts
WITH reasons AS (
    SELECT batch, reason FROM screened_units UNION ALL SELECT batch, reason FROM screened_rentals
), judged AS (
    SELECT delivery_id,
        CASE
            WHEN NOT (bool_or(kind = 'unit') AND bool_or(kind = 'rent_roll'))
                OR delivery_id IN (SELECT batch FROM reasons WHERE reason = 'bad_number') THEN 'staging_failed'
            WHEN delivery_id NOT IN (SELECT batch FROM unit_lines INTERSECT SELECT batch FROM rental_lines) THEN 'empty'
            WHEN delivery_id IN (SELECT batch FROM reasons WHERE reason IS NOT NULL) THEN 'invalid'
            ELSE 'loaded'
        END AS outcome
    FROM export_files
    GROUP BY delivery_id
)
SELECT delivery_id, outcome,
    (SELECT count(DISTINCT facility_name) FROM readable_units WHERE batch = loaded) AS facilities,
    (SELECT count(*) FROM keyed_units WHERE batch = loaded) AS units,
    (SELECT count(*) FROM keyed_tenants WHERE batch = loaded) AS tenants,
    (SELECT count(*) FROM keyed_contracts WHERE batch = loaded) AS contracts,
    (SELECT count(*) FROM keyed_contracts WHERE batch = loaded) AS invoices,
    (SELECT coalesce(sum(currentamountowed), 0) FROM keyed_contracts WHERE batch = loaded)::DECIMAL(20, 2) AS total_owed
FROM (SELECT *, if(outcome = 'loaded', delivery_id, NULL) AS loaded FROM judged)
