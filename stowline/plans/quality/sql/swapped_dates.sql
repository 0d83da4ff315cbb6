-- needs: white_space, facility_date_orders, date_texts
SELECT line_no, facility_name, column_name, text AS value, moment AS as_loaded,
    make_date(year(moment), day(moment), month(moment)) + moment::TIME AS corrected
FROM rent_roll UNPIVOT (text FOR column_name IN (rent_start_date, rent_end_date))
JOIN facility_date_orders USING (facility_name)
JOIN date_texts USING (text)
WHERE likely_order = 'day_first'
    AND regexp_matches(trim(text, (FROM white_space)), '^\d\d?[-/]')
    AND day(moment) <= 12
    AND day(moment) <> month(moment)
