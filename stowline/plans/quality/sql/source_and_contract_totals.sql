-- needs: readable_rentals, keyed_contracts
WITH source AS (
    SELECT coalesce(facility_name, '') AS name, count(*) AS lines, count(rent_start_date) AS dated,
        coalesce(sum(owed_money), 0) AS owed
    FROM readable_rentals
    GROUP BY ALL
), built AS (
    SELECT coalesce(facility_name, '') AS name, count(*) AS n, sum(currentamountowed) AS owed
    FROM keyed_contracts
    GROUP BY ALL
)
SELECT name AS facility_name, lines AS roll_rows, lines - dated AS undated_rows,
    coalesce(n, 0) AS contracts, coalesce(n, 0) - dated AS surplus_contracts,
    source.owed::DECIMAL(20, 2) AS source_owed,
    coalesce(built.owed, 0)::DECIMAL(20, 2) AS contract_owed,
    (contract_owed - source_owed)::DECIMAL(20, 2) AS difference
FROM source
LEFT JOIN built USING (name)
