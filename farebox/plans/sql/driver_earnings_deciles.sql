WITH {counted_trips},
per_driver AS (
    SELECT hack_license, sum(total_amount) AS amount FROM counted_trips WHERE hack_license <> '' GROUP BY hack_license
),
placed AS (
    SELECT amount, CAST((10 * row_number() OVER (ORDER BY amount, hack_license) + count(*) OVER () - 1) // count(*) OVER () AS INTEGER) AS decile
    FROM per_driver
)
SELECT decile, count(*) AS drivers, CAST(min(amount) AS DOUBLE) AS min_revenue, CAST(max(amount) AS DOUBLE) AS max_revenue,
       CAST(sum(amount) AS DOUBLE) AS revenue,
       CAST(sum(amount) AS DOUBLE) / nullif(CAST((SELECT sum(amount) FROM per_driver) AS DOUBLE), 0) AS share
FROM placed GROUP BY decile
