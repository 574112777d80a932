"""Conforming raw payment events to the stored event schema.

A raw row is valid when its status is exactly one of the stored statuses; case
and stray spaces count, and a null status is invalid. Valid rows are cast to
the stored schema (event time cut to the whole second, a missing failure
reason stored as the empty string). Invalid rows are kept, unchanged, in a
quarantine frame together with the reason, so that valid plus quarantined rows
always add up to the input.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvista.functions.columns import valid_status, valid_status_sql
from payvista.schemas import EVENT_COLUMNS, EVENTS


class Conformed(NamedTuple):
    valid: DataFrame
    rejected: DataFrame


def conformed_columns(df: DataFrame) -> DataFrame:
    """Project an already validated frame onto the stored event columns."""
    return df.selectExpr(
        "CAST(transaction_id AS STRING) AS transaction_id",
        "CAST(merchant_id AS STRING) AS merchant_id",
        "date_trunc('second', event_time) AS event_time",
        f"CAST(amount AS {EVENTS['amount'].dataType.simpleString()}) AS amount",
        "CAST(payment_method AS STRING) AS payment_method",
        "CAST(status AS STRING) AS status",
        "coalesce(CAST(failure_reason AS STRING), '') AS failure_reason",
    )


def rejection_reason() -> F.Column:
    """Why a raw row cannot be stored, or null when it can."""
    return (F.when(F.col("status").isNull(), F.lit("status is null"))
            .when(~valid_status("status"), F.concat(F.lit("unknown status '"), F.col("status"), F.lit("'"))))


def valid_events(raw: DataFrame) -> DataFrame:
    """Valid rows of a raw event frame, conformed; repeats are kept."""
    return conformed_columns(raw.filter(valid_status_sql("status")))


def conform_events(raw: DataFrame) -> Conformed:
    """Split raw events into conformed valid rows and quarantined rows with a reason.

    Both outputs come from one filter each over the same input, so a caller that
    writes both should persist ``raw`` (a micro-batch) first.
    """
    valid = valid_events(raw)
    rejected = raw.filter(~valid_status("status") | F.col("status").isNull()) \
        .withColumn("reject_reason", rejection_reason())
    return Conformed(valid, rejected)


__all__ = ["Conformed", "conform_events", "valid_events", "conformed_columns", "EVENT_COLUMNS"]
