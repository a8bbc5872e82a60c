WITH {total_line_fields},
{counted_trips},
saved AS (
    SELECT hack_license, arg_max_null(CASE WHEN isfinite(revenue) THEN revenue END, line_id) AS saved_revenue
    FROM total_line_parsed WHERE hack_license <> '' GROUP BY hack_license
),
trips_now AS (
    SELECT hack_license, CAST(sum(total_amount) AS DOUBLE) AS current_revenue
    FROM counted_trips WHERE hack_license <> '' GROUP BY hack_license
),
compared AS (
    SELECT coalesce(s.hack_license, t.hack_license) AS hack_license, saved_revenue, current_revenue,
           CASE WHEN s.hack_license IS NULL THEN 'unsaved'
                WHEN t.hack_license IS NULL THEN 'gone'
                WHEN saved_revenue IS NULL THEN 'damaged'
                WHEN abs(saved_revenue - current_revenue) > 0.005 THEN 'changed'
           END AS status
    FROM saved s FULL JOIN trips_now t ON s.hack_license = t.hack_license
)
SELECT * FROM compared WHERE status IS NOT NULL
