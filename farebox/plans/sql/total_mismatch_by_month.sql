WITH {counted_trips},
complete AS (
    SELECT *, total_amount - (fare_amount + surcharge + mta_tax + tip_amount + tolls_amount) AS gap
    FROM counted_trips
    WHERE fare_amount IS NOT NULL AND surcharge IS NOT NULL AND mta_tax IS NOT NULL
      AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL
)
SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS pickup_month,
       count(*) AS compared,
       count(*) FILTER (WHERE gap <> 0) AS mismatched,
       CAST(sum(gap) AS DOUBLE) AS difference
FROM complete GROUP BY 1
