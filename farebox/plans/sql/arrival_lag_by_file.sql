WITH {fare_line_fields}
SELECT file_name,
       min(arrived_at) AS arrived_at,
       count(*) AS trips,
       min(pickup_datetime) AS first_pickup,
       max(pickup_datetime) AS last_pickup,
       max(datediff('day', CAST(pickup_datetime AS DATE), CAST(arrived_at AS DATE))) AS max_lag_days,
       count(*) FILTER (WHERE date_trunc('month', CAST(pickup_datetime AS DATE))
                              < date_trunc('month', CAST(arrived_at AS DATE)) - INTERVAL 1 MONTH) AS late_trips
FROM fare_line_trips GROUP BY file_name
