WITH {counted_trips}
SELECT hack_license, CAST(sum(total_amount) AS DOUBLE) AS revenue
FROM counted_trips GROUP BY hack_license
