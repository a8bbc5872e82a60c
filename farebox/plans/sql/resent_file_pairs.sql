WITH {fare_line_fields},
files AS (SELECT file_name, min(arrived_at) AS arrived_at FROM fare_lines GROUP BY file_name),
held AS (
    SELECT medallion, hack_license, pickup_datetime, file_name, sum(total_amount) AS amount
    FROM fare_line_trips GROUP BY ALL
),
sizes AS (SELECT file_name, arrived_at, count(*) AS trips FROM held JOIN files USING (file_name) GROUP BY ALL)
SELECT e.file_name AS earlier_file, l.file_name AS later_file, any_value(e.trips) AS earlier_trips, any_value(l.trips) AS later_trips,
       count(*) AS shared_trips, CAST(sum(b.amount) AS DOUBLE) AS repeated_revenue
FROM held a JOIN held b USING (medallion, hack_license, pickup_datetime)
JOIN sizes e ON e.file_name = a.file_name JOIN sizes l ON l.file_name = b.file_name
WHERE (e.arrived_at, e.file_name) < (l.arrived_at, l.file_name)
GROUP BY e.file_name, l.file_name
