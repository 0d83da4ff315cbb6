-- One unit per distinct description and rent.
-- needs: readable_units, unit_rents
SELECT *,
    row_number() OVER (PARTITION BY batch ORDER BY facility_name, unit_number, first_line, rent_line) AS unitid
FROM (
    SELECT batch, facility_name, unit_number, unitwidth, unitlength, unitheight, unit_type, min(line_no) AS first_line
    FROM readable_units
    WHERE facility_name IS NOT NULL AND unit_number IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN unit_rents USING (batch, facility_name, unit_number)
