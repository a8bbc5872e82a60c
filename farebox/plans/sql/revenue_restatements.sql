WITH {fare_line_fields},
added AS (
    SELECT CAST(pickup_datetime AS DATE) AS pickup_date, CAST(arrived_at AS DATE) AS arrival_date, count(*) AS trips, sum(total_amount) AS amount
    FROM fare_line_trips GROUP BY ALL
)
SELECT a.pickup_date, a.arrival_date, a.trips, CAST(a.amount AS DOUBLE) AS added_revenue, CAST(sum(b.amount) AS DOUBLE) AS revenue_to_date
FROM added a JOIN added b ON b.pickup_date = a.pickup_date AND b.arrival_date <= a.arrival_date GROUP BY ALL
