WITH {counted_trips}
SELECT medallion, CAST(sum(total_amount) AS DOUBLE) AS revenue
FROM counted_trips GROUP BY medallion
