"""Reference SQL for the jobs whose result SQL can state.

Each ``sql/<job>.sql`` file beside this module is DuckDB SQL over the input
tables registered as views under their own names (``reading_history``,
``api_responses``, ``stations``, ``aqi_bands``).  The tests run every job
against its SQL on small tables, odd rows included.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Job name to DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
