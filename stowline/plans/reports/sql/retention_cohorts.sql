-- needs: lettings
SELECT cohort::DATE AS cohort_month, date_diff('month', cohort, moment)::INT AS months_later, count(*) AS cohort_size,
    count(*) FILTER (until > moment) AS still_running, still_running / cohort_size AS retention
FROM (
    SELECT until, date_trunc('month', startdate) AS cohort,
        unnest(generate_series(cohort + INTERVAL 1 MONTH, TIMESTAMP '2026-01-01', INTERVAL 1 MONTH)) AS moment
    FROM lettings
)
GROUP BY cohort, moment
