WITH {counted_trips},
placed AS (
    SELECT date_trunc('month', pickup_date) AS month, fare_amount,
           row_number() OVER (PARTITION BY date_trunc('month', pickup_date) ORDER BY fare_amount) AS place,
           count(*) OVER (PARTITION BY date_trunc('month', pickup_date)) AS trips
    FROM counted_trips WHERE fare_amount IS NOT NULL
)
SELECT CAST(month AS DATE) AS month, trips, min(fare_amount) FILTER (100 * place >= 50 * trips) AS median_fare,
       min(fare_amount) FILTER (100 * place >= 90 * trips) AS p90_fare, min(fare_amount) FILTER (100 * place >= 99 * trips) AS p99_fare
FROM placed GROUP BY month, trips
