"""CSV exchange of the merchant export and transaction history.

Files carry a header row; text keeps its commas, quotes and spaces (quotes are
doubled, whitespace is never trimmed), dates are ``YYYY-MM-DD``, amounts keep
their two decimals, and a null is an empty field. Reading always applies the
declared schema. An empty text is written as a pair of quotes, so it stays apart
from a null, and text may hold line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}
# An unquoted empty field reads as the null value. It is a character that exchanged text
# doesn't hold, so that a quoted empty field stays an empty text.
_READ = _OPTIONS | {"nullValue": "\0", "multiLine": "true", "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header, replacing ``path``."""
    df.write.options(**_OPTIONS, nullValue="", emptyValue='""').mode("overwrite").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header using the declared schema (no inference)."""
    return spark.read.schema(schema).options(**_READ).csv(path)
