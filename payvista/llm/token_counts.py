"""Token counts of documents, with a cache of counts by content.

The cache is a Parquet table with the digest of a text, the digest of the
vocabulary file and the count. Only texts that it lacks are encoded, each once
however many documents hold it, and their counts are appended.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvista.llm.staging import in_short_batches, small, staged, texts
from payvista.llm.tokens import tokenizer_path
from payvista.session import scratch_path

_CACHE = "digest binary, version string, n_tokens long"
LIMIT = 4096


@lru_cache(maxsize=2)
def _pieces(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def _counted(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                ids = _pieces(path).encode(part.column(1).to_pylist(), num_threads=1)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([len(i) for i in ids], pa.int64())],
                                                 ["digest", "n_tokens"])
    return run


def token_counts(docs: DataFrame, cache: str, model: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. ``cache``
    is the path of the cache table, made if it is missing; runs that share it must
    follow one another. ``model`` is the path of a SentencePiece model. A null text
    counts as an empty one, which has no tokens. Repeated rows stay repeated.
    """
    spark, path = docs.sparkSession, model or tokenizer_path("piece_bpe_32k.model")
    version = sha256(Path(path).read_bytes()).hexdigest()
    docs = in_short_batches(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
    spark.createDataFrame([], _CACHE).write.mode("append").parquet(cache)
    known = spark.read.schema(_CACHE).parquet(cache).where(F.col("version") == version)
    sizes = staged(docs.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "digests")
    misses = staged(sizes.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
                    .join(known, "digest", "left_anti"), "misses")
    one = small(misses.selectExpr("doc_id AS chosen", "digest AS missing"))
    counted = docs.join(one, F.col("doc_id").eqNullSafe(F.col("chosen")) & (F.col("digest") == F.col("missing")),
                        "left_semi").select("digest", "text") \
        .mapInArrow(_counted(path), "digest binary, n_tokens long")
    (counted.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
     .select("digest", F.lit(version).alias("version"), "n_tokens").write.mode("append").parquet(cache))
    known = spark.read.schema(_CACHE).parquet(cache).where(F.col("version") == version)
    return sizes.join(known.select("digest", "n_tokens"), "digest").select("doc_id", "n_bytes", "n_tokens")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 4,096 tokens."""
    counts = token_counts(texts(spark, root), scratch_path(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
