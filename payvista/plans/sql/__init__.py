"""DuckDB SQL stating what each reporting query returns, one file per query.

The files read the raw tables as views named ``merchants``, ``payment_events``,
``history_txns``, ``daily_merchant_stats`` and ``query_log`` at the default
clock, and serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Queries that have a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """SQL text for query ``name``."""
    return (_HERE / f"{name}.sql").read_text()
