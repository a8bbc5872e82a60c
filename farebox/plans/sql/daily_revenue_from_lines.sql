WITH {fare_line_fields}
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, CAST(sum(total_amount) AS DOUBLE) AS revenue
FROM fare_line_trips GROUP BY 1
