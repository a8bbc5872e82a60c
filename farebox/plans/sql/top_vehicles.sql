WITH {counted_trips},
totals AS (
    SELECT medallion, CAST(sum(total_amount) AS DOUBLE) AS revenue
    FROM counted_trips WHERE medallion IS NOT NULL AND medallion <> ''
    GROUP BY medallion
),
ranked AS (
    SELECT medallion, revenue,
           CAST(row_number() OVER (ORDER BY revenue DESC, medallion ASC) AS INTEGER) AS rank
    FROM totals
)
SELECT medallion, revenue, rank FROM ranked WHERE rank <= 5 ORDER BY rank DESC
