-- Every unit line with the reason for which it is rejected, if any.
-- needs: decoded_units
SELECT *,
    CASE
        WHEN bad_number THEN 'bad_number'
        WHEN length(facility_name) > 100 OR length(unit_type) > 20 OR length(unit_number::VARCHAR) > 10 THEN 'too_long'
        WHEN malformed THEN 'bad_size'
    END AS reason
FROM decoded_units
