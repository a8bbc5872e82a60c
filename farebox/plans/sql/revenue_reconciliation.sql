WITH {counted_trips},
by_date AS (SELECT pickup_date, sum(total_amount) AS amount FROM counted_trips GROUP BY pickup_date),
by_driver AS (SELECT hack_license, sum(total_amount) AS amount FROM counted_trips GROUP BY hack_license)
SELECT (SELECT count(*) FROM counted_trips) AS trips,
       (SELECT CAST(sum(total_amount) AS DOUBLE) FROM counted_trips) AS revenue,
       (SELECT CAST(sum(amount) AS DOUBLE) FROM by_date) AS date_revenue,
       (SELECT CAST(sum(amount) AS DOUBLE) FROM by_driver) AS driver_revenue,
       (SELECT count(*) FROM by_date) AS dates,
       (SELECT count(*) FROM by_driver) AS drivers
