-- Every rent-roll line with the reason for which it is rejected, if any.
-- needs: decoded_rentals, accepted_units
SELECT *,
    CASE
        WHEN bad_number THEN 'bad_number'
        WHEN length(firstname) > 50 OR length(lastname) > 50 OR length(email) > 100 OR length(clean_phone) > 20
            THEN 'too_long'
        WHEN monthly_rent IS NOT NULL AND rent_money IS NULL OR current_rent_owed IS NOT NULL AND owed_money IS NULL
            THEN 'out_of_range'
        WHEN rent_start_date IS NULL THEN NULL
        WHEN startdate IS NULL THEN 'bad_start'
        WHEN NOT EXISTS (
            FROM accepted_units AS u
            WHERE u.batch = r.batch AND u.facility_name = r.facility_name AND u.unit_number = r.unit_number
        ) THEN 'unknown_unit'
    END AS reason
FROM decoded_rentals AS r
