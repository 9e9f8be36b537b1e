"""airq: air-quality readings as Spark jobs.

Feed responses land as JSON text; the jobs in this package parse them into a
keyed raw readings table, merge the load history, derive the air quality index
(AQI) from concentration bands, build model features, fit and score a linear
model, and report on feed health and pollution levels.  Everything is written
against the DataFrame API so Catalyst plans it and the work spreads across the
cluster; only the tiny least-squares solve runs in NumPy.

Subpackages:

* ``functions``: column expressions (time keys, rounding, AQI band logic, JSON payloads).
* ``operators``: DataFrame transforms (cleaning, ordering, scaling, regression).
* ``sources``: declared-schema readers, keyed parquet tables, CSV export.
* ``plans``: end-to-end jobs over a folder of input tables.
* ``streaming``: Structured Streaming versions of the ingest and report jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
