"""Ready-to-run jobs over a data directory, grouped by topic in ``<topic>/jobs.py``.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Some also take a timestamp or keys.
Jobs that write accept ``output``, which defaults to scratch space kept for the lifetime of the
application. The ``.sql`` file next to a job defines its expected result as a DuckDB query.
"""
