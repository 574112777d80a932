"""Explicit schemas of raw inputs and stored tables; nothing is inferred."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(38, 2)
TICKET = T.DecimalType(10, 2)

# merchant dimension as exported (signup_date still text, two export-only columns)
MERCHANTS_EXPORT = T.StructType([
    T.StructField("merchant_id", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("signup_date", T.StringType()),
    T.StructField("avg_ticket_size", TICKET),
    T.StructField("weekly_txn_rate", T.DoubleType()),
    T.StructField("decline_rate", T.DoubleType()),
    T.StructField("will_churn", T.BooleanType()),
    T.StructField("churn_day_offset", T.IntegerType()),
])

# merchant dimension as stored
MERCHANTS = T.StructType([
    T.StructField("merchant_id", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("avg_ticket_size", TICKET),
    T.StructField("weekly_txn_rate", T.DoubleType()),
    T.StructField("decline_rate", T.DoubleType()),
])

# payment attempts as they arrive from the producers
RAW_EVENTS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("amount", MONEY),
    T.StructField("payment_method", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("failure_reason", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("flush_id", T.LongType()),
])

# conformed event columns, in stored order
EVENT_COLUMNS = ["transaction_id", "merchant_id", "event_time", "amount",
                 "payment_method", "status", "failure_reason"]
EVENTS = T.StructType([f for f in RAW_EVENTS.fields if f.name in EVENT_COLUMNS])

HISTORY = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("amount", MONEY),
    T.StructField("payment_method", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("failure_reason", T.StringType()),
])

DAILY_COLUMNS = ["day", "merchant_id", "txn_count", "failed_count", "success_amount"]
DAILY = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("txn_count", T.LongType()),
    T.StructField("failed_count", T.LongType()),
    T.StructField("success_amount", MONEY_SUM),
])

MINUTE_COLUMNS = ["minute", "txn_count", "failed_count", "amount_sum", "active_merchants"]
MINUTE = T.StructType([
    T.StructField("minute", T.TimestampType()),
    T.StructField("txn_count", T.LongType()),
    T.StructField("failed_count", T.LongType()),
    T.StructField("amount_sum", MONEY_SUM),
    T.StructField("active_merchants", T.BinaryType()),
])

QUERY_LOG = T.StructType([
    T.StructField("event_time", T.TimestampType()),
    T.StructField("query_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("query_duration_ms", T.LongType()),
    T.StructField("read_rows", T.LongType()),
    T.StructField("read_bytes", T.LongType()),
])

RAW_TABLES = {
    "merchants": MERCHANTS_EXPORT,
    "payment_events": RAW_EVENTS,
    "history_txns": HISTORY,
    "daily_merchant_stats": DAILY,
    "query_log": QUERY_LOG,
}
