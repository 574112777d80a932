"""payvista: payment-stream analytics on Spark.

Payment attempts stream into an events table; every micro-batch also appends
mergeable per-minute platform partials and per-merchant daily partials. On top
of those tables sit merchant value segments (RFM quintiles), a failure-rate
watchlist (one-sided two-proportion z test), dashboard and monitoring queries,
and table upkeep jobs (backfill, rebuild, compaction, retention, snapshots).

Everything is expressed with the DataFrame API so that Catalyst can prune
columns, push filters into the Parquet scan and plan partial aggregation.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
