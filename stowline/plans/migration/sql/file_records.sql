-- Every record of every received file as a list of fields, beside its file's header, which is record 0.
WITH records AS (
    SELECT file_id, delivery_id, kind, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS record_no
    FROM (
        SELECT *, regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '("[^"]*"|[^"\r\n])+') AS records
        FROM export_files
    )
), split AS (
    SELECT * EXCLUDE (record),
        [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)
        ] AS fields
    FROM records
)
SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY record_no) AS header FROM split
