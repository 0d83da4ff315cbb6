-- The rent-roll lines that the rules apply to. Each batch is an export of its own.
SELECT 0 AS batch, * FROM rent_roll
