"""contrail: flight-operations analytics on Apache Spark.

The package turns raw on-time flight records into validated Bronze tables,
Silver aggregates and a Gold star-join table, answers ranking and trend
questions about routes, carriers and airports, fits least-squares models of
arrival delay with full diagnostics, and forecasts many monthly series in
parallel.  Every job is a DataFrame plan; Python runs only inside Arrow
batches where Spark has no built-in operator (per-series model fitting).

Sub-packages:

* ``sources``   - readers and writers (Parquet tables, CSV, JDBC).
* ``functions`` - column expressions (NaN cleaning, exact rounding, normal
  quantiles) and small driver-side distribution helpers.
* ``operators`` - reusable DataFrame operators (top-k, ordinals, lookups,
  period change, count expansion).
* ``plans``     - the flight queries, layers, checks, regression and forecasts.
* ``streaming`` - Structured Streaming ingest and the continuously
  maintained daily table.
* ``models``    - the NumPy forecasting kernels run per series.
"""

__version__ = "0.1.0"
