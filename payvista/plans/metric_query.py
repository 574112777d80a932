"""Declarative chart queries.

A chart names metrics (Spark SQL aggregate expressions) over a table and one
of four shapes:

* time axis: ``axis`` column bucketed by ``grain`` (``PT1M``, ``PT1H``,
  ``P1D``, ``P1M`` or ``None`` for the raw value), one row per bucket;
* grouped: one row per combination of ``group_by`` columns;
* raw columns: ``columns`` selected row by row, no aggregation;
* single number: metrics only, one row.

An axis takes precedence over ``columns`` and ``group_by``. Filters are Spark SQL predicates,
all ANDed, applied before aggregation so that they can reach the scan. Results
are ordered (by ``order_by``, else by the axis or the first metric descending)
and whole unless the chart sets a ``row_limit``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAINS = {"PT1M": "minute", "PT1H": "hour", "P1D": "day", "P1W": "week", "P1M": "month", "P1Y": "year"}


def _bucket(col: str, grain: str | None) -> F.Column:
    if grain is None:
        return F.col(col)
    return F.date_trunc(GRAINS[grain], F.col(col))


def metric_query(df: DataFrame, metrics: dict[str, str] | None = None, axis: str | None = None,
                 grain: str | None = None, group_by: list[str] | None = None, columns: list[str] | None = None,
                 where: list[str] | None = None, order_by: list[tuple[str, bool]] | None = None,
                 row_limit: int | None = None) -> DataFrame:
    """Build the chart's DataFrame; ``order_by`` items are (expression, ascending)."""
    metrics = metrics or {}
    for predicate in where or []:
        df = df.filter(F.expr(predicate))
    aggs = [F.expr(e).alias(name) for name, e in metrics.items()]
    if axis:
        out = df.groupBy(_bucket(axis, grain).alias(axis)).agg(*aggs) if aggs else \
            df.select(_bucket(axis, grain).alias(axis)).distinct()
        default_order = [F.col(axis)]
    elif columns:
        out = df.select(*[F.expr(c) for c in columns])
        default_order = [F.expr(columns[0])]
    elif group_by:
        out = df.groupBy(*group_by).agg(*aggs)
        default_order = ([F.col(next(iter(metrics))).desc()] if metrics else []) + [F.col(g) for g in group_by]
    else:
        if not aggs:
            raise ValueError("a chart needs metrics, an axis, groups or raw columns")
        return df.agg(*aggs)
    order = [F.expr(e).asc() if asc else F.expr(e).desc() for e, asc in (order_by or [])] or default_order
    out = out.orderBy(*order)
    return out.limit(row_limit) if row_limit else out
