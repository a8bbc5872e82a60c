"""DataFrame operators: cleaning, revenue totals, ranking, saved totals, estimates, drivers, summaries."""
from farebox.operators.cleaning import (
    drop_header_rows,
    drop_malformed_rows,
    fare_records,
    line_quality_by_file,
    parse_trips,
    quarantine_lines,
)
from farebox.operators.components import connected_components
from farebox.operators.drivers import driver_earnings_deciles, misread_driver_ids, one_character_apart, shared_vehicle_groups
from farebox.operators.patterns import resent_file_pairs, revenue_level_shifts
from farebox.operators.quality import (
    arrival_lag_by_file,
    driver_id_variants,
    loose_driver_id,
    payment_code,
    revenue_by_month,
    revenue_by_payment_type,
    total_mismatch_by_month,
)
from farebox.operators.ranking import top_k_per_group, top_k_totals, with_positions
from farebox.operators.release import share_safe_trips
from farebox.operators.revenue import (
    counted_trips,
    exact_revenue,
    pickup_date,
    project_date_amount,
    project_driver_amount,
    revenue_by,
    revenue_by_date,
    revenue_by_date_and_driver,
    revenue_by_driver,
    revenue_by_driver_and_vehicle,
    revenue_by_vehicle,
    revenue_reconciliation,
)
from farebox.operators.summaries import (
    distinct_drivers,
    driver_sketches,
    fare_counts,
    fare_quantiles_by_month,
    periods_ending_daily,
)
from farebox.operators.totals import (
    filter_valid_totals,
    last_total_per_key,
    parse_total_lines,
    quarantine_totals,
    stale_totals,
    valid_totals,
)

__all__ = [
    "arrival_lag_by_file",
    "driver_id_variants",
    "loose_driver_id",
    "payment_code",
    "revenue_by_month",
    "revenue_by_payment_type",
    "total_mismatch_by_month",
    "connected_components",
    "counted_trips",
    "distinct_drivers",
    "driver_earnings_deciles",
    "driver_sketches",
    "drop_header_rows",
    "drop_malformed_rows",
    "exact_revenue",
    "fare_counts",
    "fare_quantiles_by_month",
    "fare_records",
    "filter_valid_totals",
    "last_total_per_key",
    "line_quality_by_file",
    "misread_driver_ids",
    "one_character_apart",
    "parse_total_lines",
    "parse_trips",
    "periods_ending_daily",
    "pickup_date",
    "project_date_amount",
    "project_driver_amount",
    "quarantine_lines",
    "quarantine_totals",
    "resent_file_pairs",
    "revenue_by",
    "revenue_by_date",
    "revenue_by_date_and_driver",
    "revenue_by_driver",
    "revenue_by_driver_and_vehicle",
    "revenue_by_vehicle",
    "revenue_level_shifts",
    "revenue_reconciliation",
    "share_safe_trips",
    "shared_vehicle_groups",
    "top_k_per_group",
    "stale_totals",
    "top_k_totals",
    "valid_totals",
    "with_positions",
]
