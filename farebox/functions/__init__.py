"""Column expressions for raw fare lines and saved total lines."""

from farebox.functions.fare_line import (
    clean_line,
    is_header,
    parse_amount,
    parse_pickup,
    reject_reason,
    split_fields,
    typed_fields,
)
from farebox.functions.totals_line import (
    format_total,
    parse_revenue,
    split_total,
    total_key,
    total_reject_reason,
    total_revenue,
)

__all__ = [
    "clean_line",
    "format_total",
    "is_header",
    "parse_amount",
    "parse_pickup",
    "parse_revenue",
    "reject_reason",
    "split_fields",
    "split_total",
    "total_key",
    "total_reject_reason",
    "total_revenue",
    "typed_fields",
]
