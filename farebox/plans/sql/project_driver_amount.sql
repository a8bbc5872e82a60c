WITH {counted_trips}
SELECT hack_license, total_amount FROM counted_trips
