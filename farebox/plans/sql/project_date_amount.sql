WITH {counted_trips}
SELECT pickup_date, total_amount FROM counted_trips
