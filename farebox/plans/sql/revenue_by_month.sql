WITH {counted_trips}
SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS pickup_month,
       count(*) AS trips,
       CAST(sum(total_amount) AS DOUBLE) AS revenue
FROM counted_trips GROUP BY 1
