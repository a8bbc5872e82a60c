WITH {fare_line_fields}
SELECT hack_license, CAST(sum(total_amount) AS DOUBLE) AS revenue
FROM fare_line_trips GROUP BY hack_license
