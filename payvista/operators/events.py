"""Access to conformed events that keeps time filters at the Parquet scan.

Conforming cuts ``event_time`` to the whole second, and a filter on that derived
column cannot be pushed into the scan. ``EventLog`` therefore applies a coarse
filter on the *raw* column first (truncation lowers a time by less than one
second, so ``start < t < end + 1s`` is a superset of ``start < trunc(t) <= end``)
and, for the stored table, a predicate on its ``month`` partition column.
Callers still apply the exact bounds on the conformed column.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from payvista.functions.columns import month_bounds, sql_ts
from payvista.operators.conform import valid_events
from payvista.schemas import EVENT_COLUMNS


class EventLog:
    """Conformed payment events from raw input (``raw=True``) or the stored events table."""

    def __init__(self, df: DataFrame, raw: bool):
        self.df = df
        self.raw = raw

    @classmethod
    def from_raw(cls, raw_events: DataFrame) -> "EventLog":
        return cls(raw_events, True)

    @classmethod
    def from_table(cls, table: DataFrame) -> "EventLog":
        return cls(table, False)

    def conform(self, df: DataFrame) -> DataFrame:
        return valid_events(df) if self.raw else df.selectExpr(*EVENT_COLUMNS)

    def all(self) -> DataFrame:
        """Every conformed event."""
        return self.conform(self.df)

    def between(self, start: _dt.datetime | None, end: _dt.datetime | None) -> DataFrame:
        """Conformed events in a superset of ``start <= event_time <= end`` (exact bounds are the caller's)."""
        conds = []
        if start is not None:
            conds.append(f"event_time >= {sql_ts(start)}")
        if end is not None:
            conds.append(f"event_time < {sql_ts(end + _dt.timedelta(seconds=1))}")
        if not self.raw and "month" in self.df.columns and start is not None and end is not None:
            conds.append(f"month IN ({', '.join(str(m) for m in month_bounds(start, end))})")
        return self.conform(self.df.filter(" AND ".join(conds)) if conds else self.df)


def as_event_log(events) -> EventLog:
    """Accept an EventLog or an already conformed DataFrame."""
    return events if isinstance(events, EventLog) else EventLog(events, False)
