"""Jobs (files and tables in, files and tables out) and named queries."""

from farebox.plans import jobs, queries

__all__ = ["jobs", "queries"]
