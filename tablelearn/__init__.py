"""PySpark jobs for supervised learning on large tables and time series."""
