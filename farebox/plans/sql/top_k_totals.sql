WITH {counted_trips},
totals AS (
    SELECT pickup_date, CAST(sum(total_amount) AS DOUBLE) AS revenue
    FROM counted_trips GROUP BY pickup_date
),
ranked AS (
    SELECT pickup_date, revenue,
           CAST(row_number() OVER (ORDER BY revenue DESC, pickup_date ASC) AS INTEGER) AS rank
    FROM totals
)
SELECT pickup_date, revenue, rank FROM ranked WHERE rank <= 5 ORDER BY rank DESC
