-- needs: loaded_table_totals
WITH cells(schema_name, table_name, built_as, others, texts) AS (
    SELECT 'rentals_raw', 'unit', NULL, [unit_number IS NULL], [facility_name, unit_size, unit_type]
    FROM decoded_units WHERE NOT bad_number
    UNION ALL
    SELECT 'rentals_raw', 'rentRoll', NULL, [unit_number IS NULL, monthly_rent IS NULL, current_rent_owed IS NULL],
        [facility_name, first_name, last_name, phone, email, rent_start_date, rent_end_date]
    FROM decoded_rentals WHERE NOT bad_number
    UNION ALL SELECT 'rentals', 'facility', 'facility', [], [name] FROM facility_table
    UNION ALL
    SELECT 'rentals', 'unit', 'unit',
        [unitwidth IS NULL, unitlength IS NULL, unitheight IS NULL, monthlyrent IS NULL], [number, unittype]
    FROM unit_table
    UNION ALL SELECT 'rentals', 'tenant', 'tenant', [], [firstname, lastname, email, phone] FROM tenant_table
    UNION ALL
    SELECT 'rentals', 'rentalContract', 'rental_contract', [enddate IS NULL, currentamountowed IS NULL], []
    FROM contract_table
    UNION ALL
    SELECT 'rentals', 'rentalInvoice', 'rental_invoice', [invoiceamount IS NULL, invoicebalance IS NULL], []
    FROM invoice_table
)
SELECT schema_name, cells.table_name, count(*) AS row_count,
    sum(len([1 FOR missing IN others IF missing]) + len(texts) - list_count(texts))::BIGINT AS null_fields,
    sum(coalesce(list_sum([length(text) FOR text IN texts]), 0))::BIGINT AS text_length,
    count(*) AS max_id,
    any_value(total_amount)::DECIMAL(20, 2) AS total_amount
FROM cells
LEFT JOIN loaded_table_totals AS totals ON totals.table_name = built_as
GROUP BY ALL
