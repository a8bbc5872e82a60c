-- Typed trips that count: pickup time and total both present.
counted_trips AS (
    SELECT *, CAST(pickup_datetime AS DATE) AS pickup_date
    FROM trip_fares
    WHERE pickup_datetime IS NOT NULL AND total_amount IS NOT NULL
)
