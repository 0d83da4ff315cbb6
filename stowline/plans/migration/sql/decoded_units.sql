-- Every unit line with its fields typed and its size parsed.
-- needs: white_space, unit_lines
WITH split AS (
    SELECT *,
        trim(unit_number, (FROM white_space)) AS bare_number,
        string_split(
            trim(upper(replace(replace(replace(unit_size, '  ', ' '), '(', ''), ')', '')), (FROM white_space)), ' '
        ) AS words
    FROM unit_lines
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(bare_number, '[+-]?[0-9]+') THEN try_cast(bare_number AS INT) END AS number,
        [
            CASE WHEN regexp_full_match(piece, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN try_cast(piece AS DOUBLE) END
            FOR piece IN string_split(words[1], 'X')
        ] AS lengths,
        string_split(words[2], 'X') AS labels
    FROM split
)
SELECT batch, line_no,
    nullif(typed.facility_name, '') AS facility_name,
    number AS unit_number,
    nullif(typed.unit_size, '') AS unit_size,
    nullif(typed.unit_type, '') AS unit_type,
    coalesce(typed.unit_number <> '' AND number IS NULL, false) AS bad_number,
    lengths[list_position(labels, 'W')] AS unitwidth,
    lengths[list_position(labels, 'L')] AS unitlength,
    lengths[list_position(labels, 'H')] AS unitheight,
    coalesce(typed.unit_size <> '' AND unitwidth + unitlength + unitheight IS NULL, false) AS malformed
FROM typed
