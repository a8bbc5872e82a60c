WITH {total_line_fields},
latest AS (
    SELECT hack_license, arg_max(revenue, line_id) AS revenue FROM total_line_valid GROUP BY hack_license
),
ranked AS (
    SELECT hack_license, revenue,
           CAST(row_number() OVER (ORDER BY revenue DESC, hack_license ASC) AS INTEGER) AS rank
    FROM latest
)
SELECT hack_license, revenue, rank FROM ranked WHERE rank <= 5 ORDER BY rank DESC
