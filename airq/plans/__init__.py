"""End-to-end jobs.  Each public job takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``:
``reading_history``, ``api_responses``, ``stations`` and ``aqi_bands``.
"""
