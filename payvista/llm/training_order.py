"""Token sequences written in training order, in files of fixed-size records.

Documents are cut into sequences of equal length. A keyed permutation gives every
sequence its slot in the training order: a Feistel network over the next power of
four, applied again while the result lies beyond the last sequence (cycle
walking). So the order needs no sort key in memory and can be made again from
the key. Ranges of slots form shards, each one file; record ``k`` of a shard begins at
``k`` times the record size, so a reader can resume anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvista.llm.staging import staged, texts
from payvista.llm.tokens import END_OF_TEXT, tokenizer_path, word_tokens
from payvista.llm.words import mix
from payvista.session import scratch_path

LENGTH = 2048
SHARD_SEQUENCES = 16_384
# Follows every sequence in a file: id 2 as a little-endian 16-bit number.
RECORD_END = "\x02\x00"


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Slots of the numbers ``index`` below ``size``, by the permutation that ``key`` names."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    walking = np.ones(len(out), dtype=bool)
    while walking.any():
        left, right = out[walking] >> half, out[walking] & low
        for turn in range(4):
            left, right = right, left ^ (mix(right + np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % 2**64)) & low)
        out[walking] = left << half | right
        walking = out >= size
    return out.astype(np.int64)


def _sequences(path: str, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = word_tokens(path), TaskContext.get().partitionId(), 0
        end, rest, size = np.array([END_OF_TEXT], "<u2").tobytes(), b"", 2 * length

        def rows(sequences: list[bytes], tokens: list[int]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * len(tokens), pa.int32()), pa.array(range(number, number + len(tokens)), pa.int64()),
                 pa.array(tokens, pa.int32()), pa.array(sequences, pa.binary())], ["part", "number", "n_tokens", "ids"])

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                stream = b"".join([rest, *(ids + end for ids in encoder.ids(batch.slice(at, 500).column(0).to_pylist()))])
                whole = len(stream) // size
                if whole:
                    yield rows([stream[i * size:(i + 1) * size] for i in range(whole)], [length] * whole)
                number, rest = number + whole, stream[whole * size:]
        if rest:
            yield rows([rest + end * ((size - len(rest)) // 2)], [len(rest) // 2])
    return run


def in_training_order(docs: DataFrame, folder: str, key: int = 1, length: int = LENGTH,
                      shard_sequences: int = SHARD_SEQUENCES, tokenizer: str | None = None) -> DataFrame:
    """Write the token sequences of ``docs`` under ``folder`` and return their index.

    ``docs`` needs ``text``; other columns are not read. Each text is followed by
    id 2, and null texts are empty. ``folder`` gets a subfolder ``shard=<n>`` for each shard,
    with one file of records: ``length`` little-endian 16-bit ids and ``RECORD_END``. The
    last sequence of each task is filled up with id 2. Returns a row for each sequence: ``slot``, ``shard``,
    ``byte_offset`` in its file, ``n_tokens`` without filling, and ``ids``.
    """
    path = tokenizer or tokenizer_path("word_bpe_49k.json")
    sequences = staged(docs.select(F.col("text").cast("string")).mapInArrow(
        _sequences(path, length), "part int, number long, n_tokens int, ids binary"), "sequences")
    # one row for each task that made sequences
    counts = sequences.groupBy("part").agg(F.count("*").alias("n")).orderBy("part").toPandas()
    total, spark = int(counts.n.sum()), docs.sparkSession
    offsets = spark.createDataFrame(
        [(int(p), int(e - n)) for p, n, e in zip(counts.part, counts.n, counts.n.cumsum())], "part int, before long")

    def slots(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), total, key))

    ordered = (sequences.join(F.broadcast(offsets), "part")
               .withColumn("slot", F.pandas_udf(slots, "long")(F.col("before") + F.col("number")))
               .withColumn("shard", F.expr(f"CAST(slot DIV {shard_sequences} AS int)")))
    shards = max(1, -(-total // shard_sequences))
    (ordered.select("shard", "slot", F.col("ids").cast("string").alias("value"))
     .repartitionByRange(shards, "shard").sortWithinPartitions("shard", "slot").drop("slot")
     .write.partitionBy("shard").option("lineSep", RECORD_END).text(folder))
    return ordered.select("slot", "shard", F.expr(f"slot % {shard_sequences} * {2 * length + 2}").alias("byte_offset"),
                          "n_tokens", "ids")


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The documents' sequences in training order: where each one stands, and its checksum."""
    index = in_training_order(texts(spark, root), scratch_path(spark, "training-order"))
    return index.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
