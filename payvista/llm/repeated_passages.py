"""Passages that occur in several places, found by content-defined chunking.

A gear hash rolls over the words of a text: for each word it is shifted by one
bit and the word's hash is added, over the last three words. A cut falls at every
word whose value is the smallest among its neighbours, and at every 17th word where that
leaves a longer gap, as in a word repeated over and over. So cuts depend on a few
words around them, and text inserted elsewhere doesn't move them. A chunk runs
from a cut to the first cut at least 16 words on. Chunks with equal digests are
equal, and each but the first in document order is a repeat. Overlapping and
adjoining repeats form a passage.
Every word of a repeated passage also stands in an earlier place, so removing
all of them leaves one copy of everything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payvista.llm.staging import in_short_batches, small, staged, texts
from payvista.llm.words import spans_hash, words

REACH = 2          # words on either side that a cut is compared with
CHUNK_WORDS = 16   # least length of a chunk
GAP_WORDS = 17     # greatest distance of two cuts; odd, so that the chunks of two alternating words begin with either
PASSAGE_WORDS = 20 # least length of what cuts enclose of a passage; a repeat of over 50 words has that


def cuts(hashes: np.ndarray) -> np.ndarray:
    """Positions of the cuts among a text's word hashes, its start and end included."""
    n = len(hashes)
    gear = np.zeros(n + 2 * REACH, dtype=np.uint64)
    for back in range(min(3, n)):  # older words are shifted further and left out
        gear[REACH + back:REACH + n] += hashes[:n - back] << np.uint64(back)
    gear[:REACH] = gear[REACH + n:] = np.iinfo(np.uint64).max
    here = gear[REACH:REACH + n]
    lowest = np.ones(n, dtype=bool)
    for step in range(1, REACH + 1):
        lowest &= (here < gear[REACH - step:REACH - step + n]) & (here <= gear[REACH + step:REACH + step + n])
    at = np.unique(np.concatenate(([0], np.flatnonzero(lowest), [n])))
    wide = np.flatnonzero(np.diff(at) > GAP_WORDS)
    return np.unique(np.concatenate([at, *(np.arange(at[i], at[i + 1], GAP_WORDS) for i in wide)]))


def chunks(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digest, first word and end of every chunk of a text."""
    hashes = words((text or "").encode())[0]
    at = cuts(hashes)
    ends = np.searchsorted(at, at + CHUNK_WORDS)
    starts, ends = at[ends < len(at)], at[ends[ends < len(at)]]
    if len(starts) and ends[-1] < len(hashes):  # the last words belong to a chunk as well
        starts = np.append(starts, at[np.searchsorted(at, len(hashes) - CHUNK_WORDS, "right") - 1])
        ends = np.append(ends, len(hashes))
    return spans_hash(hashes, starts, ends).view(np.int64), starts, ends


def _chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [chunks(text.as_py()) for text in batch.column(1)]
        if not parts:
            continue
        ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])))
        again = []
        for digest, _, _ in parts:
            seen = np.ones(len(digest), dtype=bool)
            seen[np.unique(digest, return_index=True)[1]] = False
            again.append(seen)
        digest, start, end = (np.concatenate([p[i] for p in parts]) for i in range(3))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(digest), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)),
             pa.array(np.concatenate(again))], ["doc_id", "digest", "start", "end", "again"])


def repeated_spans(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Word ranges of ``docs`` that repeat earlier text, of ``passage_words`` words or more.

    ``docs`` needs ``doc_id`` (long, a key) and ``text``; other columns are not
    read. Returns ``doc_id``, ``start`` and ``end`` (positions of words) and
    ``first_doc_id``, the first document that holds some of the passage (perhaps
    the same one). Null and empty texts, and those under 16 words, have none.
    """
    docs = in_short_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = staged(docs.mapInArrow(_chunk_rows, "doc_id long, digest long, start int, end int, again boolean"),
                   "chunks")
    firsts = staged(found.groupBy("digest").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc_id"))
                    .where("n > 1").drop("n"), "repeats")
    repeats = found.join(firsts, "digest").where("doc_id <> first_doc_id OR again")
    before = Window.partitionBy("doc_id").orderBy("start", "end")
    reach = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= reach, 0).otherwise(1)
    return (repeats.withColumn("opens", opens).withColumn("passage", F.sum("opens").over(before))
            .groupBy("doc_id", "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id"))
            .where(F.col("end") - F.col("start") >= passage_words).drop("passage"))


def _with_spans(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """``docs`` with the array ``_spans`` of each document's repeated ranges, in order."""
    lists = staged(spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end", "first_doc_id")))
                                               .alias("_spans")), "spans")
    return docs.join(small(lists, 100_000), "doc_id", how)


def _byte_ranges(data: bytes, spans: list[dict]) -> list[tuple[int, int]]:
    _, first, end = words(data)
    return [(int(first[s["start"]]), int(end[s["end"] - 1])) for s in spans]


def repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """The passages of :func:`repeated_spans` with their text, as ``passage``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode()
                rows += [s | {"doc_id": doc_id, "passage": data[a:b].decode()}
                         for s, (a, b) in zip(spans, _byte_ranges(data, spans))]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("doc_id", pa.int64()), ("first_doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()),
                ("passage", pa.string())]))

    docs = in_short_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return _with_spans(docs, repeated_spans(docs, passage_words), "inner").mapInArrow(
        run, "doc_id long, first_doc_id long, start int, end int, passage string")


def _cut(column: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for text, ranges in zip(column, spans):
        if text is not None and ranges is not None and len(ranges):
            data, at, kept = text.encode(), 0, []
            for a, b in _byte_ranges(data, ranges):
                kept.append(data[at:a])
                at = b
            text = b"".join([*kept, data[at:]]).decode().strip()
        out.append(text)
    return pd.Series(out, dtype=object)


def without_repeats(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` with every repeated passage cut out of ``text`` but where it stands first.

    All rows and columns are kept; a text that was all repeats becomes empty, and a
    column ``n_chars``, if there is one, follows the text.
    """
    cut = _with_spans(docs, repeated_spans(docs, passage_words), "left") \
        .withColumn("text", F.pandas_udf(_cut, "string")("text", "_spans"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage that repeats earlier text of the documents."""
    return repeated_passages(texts(spark, root))
