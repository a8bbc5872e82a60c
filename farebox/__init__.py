"""farebox: taxi fare analytics on Spark.

Turns large, dirty CSV fare logs into a typed trip table, totals revenue to
the cent by date, driver and vehicle, ranks the top earners overall or
within a group, and reads and writes those totals as sharded tab-separated
files, in batch or as files keep arriving.

Layout:

* :mod:`farebox.functions` – column expressions that parse one line;
* :mod:`farebox.sources` – Parquet tables, delivered text files, totals files;
* :mod:`farebox.operators` – cleaning, revenue, ranking, saved totals, estimates;
* :mod:`farebox.plans` – batch jobs and named queries over a table folder;
* :mod:`farebox.streaming` – incremental versions over arriving files.
"""

__version__ = "0.1.0"
