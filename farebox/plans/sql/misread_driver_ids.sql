WITH {counted_trips},
per_id AS (
    SELECT hack_license AS id, count(*) AS trips, CAST(sum(total_amount) AS DOUBLE) AS revenue
    FROM counted_trips WHERE hack_license <> '' GROUP BY hack_license
),
pairs AS (
    SELECT a, b FROM per_id a JOIN per_id b
    ON a.trips > b.trips OR (a.trips = b.trips AND a.id < b.id)
    WHERE abs(length(a.id) - length(b.id)) <= 1
      AND len(list_filter(range(1, greatest(length(a.id), length(b.id)) + 1), lambda i:
          substr(a.id, 1, i - 1) = substr(b.id, 1, i - 1)
          AND substr(a.id, CASE WHEN length(a.id) < length(b.id) THEN i ELSE i + 1 END)
            = substr(b.id, CASE WHEN length(b.id) < length(a.id) THEN i ELSE i + 1 END))) > 0
)
SELECT a.id AS hack_license, b.id AS misread_license, a.trips AS trips, b.trips AS misread_trips,
       a.revenue AS revenue, b.revenue AS misread_revenue
FROM pairs
