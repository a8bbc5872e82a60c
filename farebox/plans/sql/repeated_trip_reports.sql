WITH {fare_line_fields}
SELECT medallion, hack_license, pickup_datetime, count(*) AS reports, count(DISTINCT file_name) AS files,
       CAST(sum(total_amount) AS DOUBLE) AS revenue, CAST(max_by(total_amount, line_id) AS DOUBLE) AS last_total
FROM fare_line_trips GROUP BY medallion, hack_license, pickup_datetime HAVING count(*) > 1
