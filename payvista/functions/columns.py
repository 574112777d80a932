"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and can be pushed into Parquet scans where they are filters.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from payvista.config import VALID_STATUSES


def parse_ts(value) -> _dt.datetime:
    """Parse a clock value given as text or datetime into a naive UTC datetime."""
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None)
    return _dt.datetime.fromisoformat(str(value).replace("T", " ").replace("Z", ""))


def sql_ts(value) -> str:
    """A SQL timestamp literal for a clock value, read in the session time zone (UTC)."""
    return f"TIMESTAMP '{parse_ts(value).isoformat(sep=' ')}'"


def clock(value) -> Column:
    """A clock value as a timestamp literal; unlike ``F.lit(datetime)`` it doesn't depend on the host's time zone."""
    return F.expr(sql_ts(value))


def sql_date(value: _dt.date) -> str:
    """A SQL date literal."""
    return f"DATE '{value.isoformat()}'"


def sql_double(value: float) -> str:
    """A SQL double literal (a bare decimal number would be typed DECIMAL)."""
    return f"{float(value)!r}D"


def valid_status_sql(col: str = "status") -> str:
    """SQL form of :func:`valid_status`."""
    return f"{col} IN ({', '.join(repr(s) for s in VALID_STATUSES)}) AND {col} IS NOT NULL"


def valid_status(col: str = "status") -> Column:
    """True for the two statuses a stored event may carry (exact match, case and spaces count)."""
    return F.col(col).isin(*VALID_STATUSES) & F.col(col).isNotNull()


def month_key(ts_col) -> Column:
    """Partition key ``yyyymm`` of a timestamp or date, as an int (for example 202611)."""
    c = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return (F.year(c) * 100 + F.month(c)).cast("int")


def month_bounds(start: _dt.datetime, end: _dt.datetime) -> list[int]:
    """All ``yyyymm`` keys touched by [start, end]; used to prune month partitions."""
    keys, y, m = [], start.year, start.month
    while (y, m) <= (end.year, end.month):
        keys.append(y * 100 + m)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return keys


# Units for human-readable byte sizes, powers of 1024.
SIZE_UNITS = ("B", "KiB", "MiB", "GiB", "TiB")


def readable_size(col) -> Column:
    """Bytes as text with the largest unit keeping the value >= 1, two decimals, e.g. '7.05 KiB'."""
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    expr = None
    for power in range(len(SIZE_UNITS) - 1, -1, -1):
        scaled = c / F.lit(float(1024 ** power))
        text = F.format_string("%.2f %s", F.round(scaled, 2), F.lit(SIZE_UNITS[power]))
        cond = c >= F.lit(float(1024 ** power)) if power else F.lit(True)
        expr = F.when(cond, text) if expr is None else expr.when(cond, text)
    return expr.otherwise(F.format_string("%.2f %s", F.round(c, 2), F.lit("B")))


def sorted_result(df, *cols):
    """Totally order a result whose size is bounded by the query's parameters.

    Dashboard results are bounded by a time span, a grain, a top-k or the six
    segments, not by the data volume. For them one small shuffle into a single
    partition and a local sort is cheaper than the sampled range partitioning
    that ``orderBy`` plans; the aggregation before it keeps its parallelism.
    Results that grow with the data keep ``orderBy``.
    """
    return df.repartition(1).sortWithinPartitions(*cols)


def sorted_few_groups(df, *cols):
    """Totally order an aggregate whose group keys are bounded by the query's parameters.

    When the keys come from a bounded domain (minutes of a trailing span, hours,
    days or months of a calendar, the six segments), each map task sends at most
    that many partial rows, so the final aggregation can run in the one task that
    also sorts: ``coalesce(1)`` adds no shuffle, saving the stage that
    :func:`sorted_result` plans. Use :func:`sorted_result` when the number of
    groups grows with the data.
    """
    return df.coalesce(1).sortWithinPartitions(*cols)

