"""Per-series forecasting kernels (NumPy), run inside Spark's grouped maps.

Each kernel takes one short series as a NumPy array and returns point
forecasts with prediction bounds.  Spark does the distribution: one group
per series, many series per task.
"""
