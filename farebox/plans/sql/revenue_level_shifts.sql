WITH {counted_trips},
calendar AS (
    SELECT CAST(unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY)) AS DATE) AS day FROM counted_trips
),
daily AS (
    SELECT day, coalesce(sum(total_amount), 0) AS amount FROM calendar LEFT JOIN counted_trips ON pickup_date = day GROUP BY day
),
levels AS (
    SELECT d.day, CAST(sum(o.amount) FILTER (o.day < d.day) AS DOUBLE) / 28 AS revenue_before,
           CAST(sum(o.amount) FILTER (o.day >= d.day) AS DOUBLE) / 28 AS revenue_after
    FROM daily d JOIN daily o ON o.day BETWEEN d.day - 28 AND d.day + 27
    GROUP BY d.day HAVING count(*) = 56
),
changes AS (SELECT *, revenue_after / revenue_before - 1 AS change FROM levels WHERE revenue_before > 0)
SELECT day AS shift_date, revenue_before, revenue_after, change FROM changes c
WHERE abs(change) >= 0.1 AND NOT EXISTS (
    SELECT 1 FROM changes o
    WHERE o.day BETWEEN c.day - 27 AND c.day + 27 AND o.day <> c.day
      AND (abs(o.change) > abs(c.change) OR (abs(o.change) = abs(c.change) AND o.day < c.day)))
