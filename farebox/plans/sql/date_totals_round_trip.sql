WITH {counted_trips}
SELECT pickup_date, CAST(sum(total_amount) AS DOUBLE) AS revenue
FROM counted_trips GROUP BY pickup_date
