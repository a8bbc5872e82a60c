"""Sources and sinks: Parquet tables, delivered text files and saved totals."""

from farebox.sources.tables import (
    read_fare_lines,
    read_table,
    read_total_lines,
    read_trip_fares,
    table_path,
)
from farebox.sources.text_files import read_lines, scan_trip_lines, write_lines
from farebox.sources.totals_tsv import (
    read_date_totals_tsv,
    read_totals_tsv,
    scan_totals_tsv,
    write_ranked_tsv,
    write_totals_tsv,
)

__all__ = [
    "read_date_totals_tsv",
    "read_fare_lines",
    "read_lines",
    "read_table",
    "read_total_lines",
    "read_totals_tsv",
    "read_trip_fares",
    "scan_totals_tsv",
    "scan_trip_lines",
    "table_path",
    "write_lines",
    "write_ranked_tsv",
    "write_totals_tsv",
]
