WITH {counted_trips},
totals AS (
    SELECT pickup_date, hack_license, CAST(sum(total_amount) AS DOUBLE) AS revenue
    FROM counted_trips WHERE hack_license IS NOT NULL AND hack_license <> ''
    GROUP BY pickup_date, hack_license
),
ranked AS (
    SELECT pickup_date,
           CAST(row_number() OVER (PARTITION BY pickup_date ORDER BY revenue DESC, hack_license ASC) AS INTEGER) AS rank,
           hack_license, revenue
    FROM totals
)
SELECT pickup_date, rank, hack_license, revenue FROM ranked WHERE rank <= 5
