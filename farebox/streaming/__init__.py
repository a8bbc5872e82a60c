"""Incremental fare processing over arriving files (Structured Streaming)."""

from farebox.streaming.fare_stream import (
    fare_line_stream,
    read_current_totals,
    read_final_daily_revenue,
    read_leaderboard,
    read_quarantine,
    read_trip_table,
    read_unique_trips,
    snapshot_totals,
    start_revenue_totals,
    start_top_drivers,
    start_trip_table,
    start_unique_trips,
    start_watermarked_daily_revenue,
)

__all__ = [
    "fare_line_stream",
    "read_current_totals",
    "read_final_daily_revenue",
    "read_leaderboard",
    "read_quarantine",
    "read_trip_table",
    "read_unique_trips",
    "snapshot_totals",
    "start_revenue_totals",
    "start_top_drivers",
    "start_trip_table",
    "start_unique_trips",
    "start_watermarked_daily_revenue",
]
