WITH {counted_trips},
totals AS (
    SELECT hack_license, CAST(sum(total_amount) AS DOUBLE) AS revenue
    FROM counted_trips WHERE hack_license IS NOT NULL AND hack_license <> ''
    GROUP BY hack_license
),
ranked AS (
    SELECT hack_license, revenue,
           CAST(row_number() OVER (ORDER BY revenue DESC, hack_license ASC) AS INTEGER) AS rank
    FROM totals
)
SELECT hack_license, revenue, rank FROM ranked WHERE rank <= 5 ORDER BY rank DESC
