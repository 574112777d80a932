"""Collocations: phrases whose words stand together more often than their parts do alone.

Phrases are counted by dynamic itemset counting. The texts are dealt to shards, which are scanned in
turn, round and round. A phrase is counted from the moment when both phrases that are one word
shorter have reached the threshold, in the middle of a round if need be, and until every shard has been
scanned once since. So phrases of all lengths are counted side by side, and only those that can
be frequent. Single words are counted while the texts are dealt.

Words and phrases are 64-bit hashes in the shards; a word's hash includes its language. Which ones
have reached the threshold is sent to the executors as a table of bounded size, indexed by
the first bits of the hash. Where two hashes share a place there, a phrase may be counted too
early or in vain, but never wrongly: its first scan is never dated before those of its parts.

Most phrases occur a few times only, so counts travel as arrays: a row has the sorted hashes of one range and
their counts. Only what may have reached the threshold becomes a row of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payvista.llm.staging import added, in_short_batches, staged, texts
from payvista.llm.words import mix, spans_hash, words
from payvista.session import scratch_path

LEAST = 30        # occurrences of a phrase
LONGEST = 4       # words of a phrase
SHARDS = 4
_NEVER = 255
_TEXT_BYTES = 8 << 20    # texts whose words are counted together
_ROW_WORDS = 1 << 15
_ROWS = 40               # rows of a shard that are scanned together
# A-Z in lower case, marks that end a piece as line feeds, tabs as spaces.
_FOLD = bytes(10 if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else ord(chr(b).lower()) if b < 128 else b for b in range(256))
_DEALT = "shard int, part int, lang string, n long, ids binary, counts binary, words binary"
_COUNTS = "size int, part int, ids binary, counts binary"


def encode(lang: str, found: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Hashes of the words of some texts, with a 0 between two pieces, and the distinct ones in order with counts and words."""
    data = b"\n".join(found).translate(_FOLD)
    hashes, first, end = words(data)
    ids = mix(hashes ^ np.uint64(int.from_bytes(blake2b(lang.encode(), digest_size=8).digest())))
    piece = np.searchsorted(np.flatnonzero(np.frombuffer(data, np.uint8) == 10), first)
    order = np.argsort(ids)
    start = np.flatnonzero(np.diff(ids[order], prepend=~ids[order[:1]]))
    at = order[start]
    known = [data[a:b] for a, b in zip(first[at].tolist(), end[at].tolist())]
    return np.insert(ids, np.flatnonzero(np.diff(piece)) + 1, 0), ids[at], np.diff(start, append=len(ids)), known


def _ranges(ids: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """The places of sorted hashes that belong to each of ``parts`` equal ranges, a power of two; empty ones are left out."""
    shift = np.uint64(64 - (parts.bit_length() - 1))
    ends = np.searchsorted(ids, np.arange(1, parts, dtype=np.uint64) << shift).tolist()
    return ((part, slice(a, b)) for part, (a, b) in enumerate(zip([0, *ends], [*ends, len(ids)])) if a < b)


def _arrays(column: pa.Array | pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), kind) for value in column]


def summed(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in order, each with the sum of its counts."""
    distinct, total = np.unique(ids, return_counts=True)
    more = np.flatnonzero(counts > 1)  # few, so that only they are looked up
    np.add.at(total, np.searchsorted(distinct, ids[more]), counts[more] - 1)
    return distinct, total


def _dealt(parts: int):
    """Rows of hashed words for every shard; those of shard -1 are the words and their counts."""
    schema = pa.schema([("shard", pa.int32()), ("part", pa.int32()), ("lang", pa.string()), ("n", pa.int64()),
                        ("ids", pa.binary()), ("counts", pa.binary()), ("words", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, row = {}, 0, TaskContext.get().partitionId()

        def rows() -> Iterator[pa.RecordBatch]:
            nonlocal row
            for lang, found in waiting.items():
                ids, distinct, counts, known = encode(lang, found)
                breaks = np.flatnonzero(ids == 0)
                at = np.searchsorted(breaks, np.arange(_ROW_WORDS, len(ids), _ROW_WORDS))
                for part in np.split(ids, np.unique(breaks[at[at < len(breaks)]])):
                    row += 1
                    yield pa.RecordBatch.from_pylist([{"shard": row % SHARDS, "part": row // SHARDS, "lang": lang,
                                                       "n": int((part != 0).sum()), "ids": part.tobytes()}], schema=schema)
                yield pa.RecordBatch.from_pylist(
                    [{"shard": -1, "part": part, "lang": lang, "ids": distinct[at].tobytes(), "counts": counts[at].tobytes(),
                      "words": b" ".join(known[at])} for part, at in _ranges(distinct, parts)], schema=schema)

        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode()
                waiting.setdefault(lang, []).append(data)
                size += len(data)
                if size >= _TEXT_BYTES:
                    yield from rows()
                    waiting, size = {}, 0
        yield from rows()
    return run


def _frequent_words(least: int):
    """The words of one range of hashes that occur ``least`` times."""
    def run(table: pa.Table) -> pa.Table:
        rows = _arrays(table["ids"], np.uint64)
        left, total = summed(np.concatenate(rows), np.concatenate(_arrays(table["counts"], np.int64)))
        left, total = left[total >= least], total[total >= least]
        found = []
        for ids, lang, known in zip(rows, table["lang"], table["words"]):
            if not len(left):
                break
            at = np.minimum(np.searchsorted(ids, left), len(ids) - 1)
            here = ids[at] == left
            if here.any():
                spelled = known.as_py().split(b" ")
                found += [(i, lang.as_py(), spelled[a].decode(), n)
                          for i, a, n in zip(left[here].view(np.int64).tolist(), at[here].tolist(), total[here].tolist())]
                left, total = left[~here], total[~here]
        columns = zip(*found) if found else [()] * 4
        return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.string(), pa.string(), pa.int64()))],
                        ["id", "lang", "word", "n"])
    return run


class Phrases:
    """All phrases of up to ``longest`` words in a row of hashed words, and when each is first counted.

    For ``size`` words, ``keys[size]`` has the hash of the phrase at every position, and ``first[size]`` the step of
    its first scan: from then on both shorter phrases in it are known to be frequent.
    """

    def __init__(self, ids: np.ndarray, since: np.ndarray, longest: int):
        shift = np.uint64(64 - (len(since).bit_length() - 1))
        self.keys, self.first = {1: ids}, {}
        reached = np.where(ids == 0, _NEVER, since[ids >> shift])
        for size in range(2, longest + 1):
            start = np.arange(max(0, len(ids) - size + 1))
            key = self.keys[size] = spans_hash(ids, start, start + size)
            self.first[size] = np.maximum(reached[:-1], reached[1:])[:len(key)]
            # not before its own first scan, also where another phrase has marked its place earlier
            reached = np.maximum(self.first[size], since[key >> shift])
        self.reached = reached


def _rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The hashed words of several rows at a time, with a 0 between them."""
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            parts = batch.column(0)[at:at + _ROWS]
            yield np.concatenate([x for p in parts for x in (np.frombuffer(p.as_buffer(), np.uint64), np.zeros(1, np.uint64))])


def _counted(since, step: int, longest: int, parts: int):
    """Counts of the phrases that are due in this step."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids in _rows_of(batches):
            found = Phrases(ids, since.value, longest)
            for size, first in found.first.items():
                due = (first <= step) & (step < first.astype(int) + SHARDS)
                key, n = np.unique(found.keys[size][due], return_counts=True)
                if len(key):
                    yield _count_rows([(size, part, key[at], n[at]) for part, at in _ranges(key, parts)])
    return run


def _count_rows(rows: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    size, part, ids, counts = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(size, pa.int32()), pa.array(part, pa.int32()), pa.array([i.tobytes() for i in ids], pa.binary()),
         pa.array([c.tobytes() for c in counts], pa.binary())], ["size", "part", "ids", "counts"])


def _merged(table: pa.Table) -> pa.Table:
    """The counts of one range of hashes, summed over the tasks that made them."""
    ids, n = summed(*(np.concatenate(_arrays(table[c], k)) for c, k in (("ids", np.uint64), ("counts", np.int64))))
    size, part = table["size"][0].as_py(), table["part"][0].as_py()
    return pa.Table.from_batches([_count_rows([(size, part, ids[at:at + _ROW_WORDS], n[at:at + _ROW_WORDS])
                                               for at in range(0, len(ids), _ROW_WORDS)])])


def _picked(least: int, places=None):
    """Single rows for the phrases that were counted ``least`` times and are marked in ``places``, if given."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, ids, n in zip(batch.column(0), _arrays(batch.column(1), np.uint64), _arrays(batch.column(2), np.int64)):
                chosen = n >= least
                if places is not None:
                    chosen &= places.value[ids >> np.uint64(64 - (len(places.value).bit_length() - 1))] != _NEVER
                ids, n = ids[chosen], n[chosen]
                yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), pa.array([size.as_py()] * len(n), pa.int32()), pa.array(n)],
                                                 ["key", "size", "n"])
    return run


def _spelled(since, wanted, longest: int):
    """The words of the ``wanted`` phrases in these rows, with zeros after the last one."""
    names = ["key", *_word_columns(longest)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids in _rows_of(batches):
            found = Phrases(ids, since.value, longest)
            shift = np.uint64(64 - (len(wanted.value).bit_length() - 1))
            for size, first in found.first.items():
                at = np.flatnonzero((first != _NEVER) & (wanted.value[found.keys[size] >> shift] != _NEVER))
                key, one = np.unique(found.keys[size][at], return_index=True)
                spelled = [ids[at[one] + o] if o < size else np.zeros(len(key), np.uint64) for o in range(longest)]
                yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in (key, *spelled)], names)
    return run


def _word_columns(longest: int) -> list[str]:
    return [f"word{i}" for i in range(longest)]


def _parted(longest: int):
    """Adds the parts of each phrase: what stands before and after each cut, and every shorter phrase inside."""
    names = ["key", "n", "words", "before", "after", "inside"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[2:]], 1).view(np.uint64)
            sizes = (spelled != 0).sum(1)
            for size in range(2, longest + 1):
                rows = np.flatnonzero(sizes == size)
                ids, start = spelled[rows, :size].reshape(-1), np.arange(len(rows)) * size

                def lists(parts: list[tuple[int, int]]) -> pa.Array:
                    """For every phrase the hashes of its parts, given by their length and offset."""
                    keys = [ids[start + o] if n == 1 else spans_hash(ids, start + o, start + o + n) for n, o in parts]
                    flat = np.stack(keys, 1).reshape(-1) if parts else np.zeros(0, np.uint64)
                    ends = np.arange(len(rows) + 1, dtype=np.int32) * len(parts)
                    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))

                if len(rows):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                         lists([(1, o) for o in range(size)]),
                         lists([(n, 0) for n in range(1, size)]), lists([(size - n, n) for n in range(1, size)]),
                         lists([(n, o) for n in range(2, size) for o in range(size - n + 1)])], names)
    return run


def _mark(since: np.ndarray, keys: DataFrame, step: int) -> int:
    """Note in ``since`` that ``keys`` are known to be frequent from ``step`` on; returns how many places are new."""
    bits, marked = len(since).bit_length() - 1, 0
    place = keys.select(F.expr(f"shiftrightunsigned(key, {64 - bits}) + 1").alias("place"))
    # bit maps of 32,768 places each, so what arrives is bounded by the length of the table
    for bucket, found in place.groupBy(F.bitmap_bucket_number("place")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("place"))).collect():
        at = np.flatnonzero(np.unpackbits(np.frombuffer(found, np.uint8), bitorder="little")) + (bucket - 1) * 32768
        at = at[since[at] == _NEVER]
        since[at] = step
        marked += len(at)
    return marked


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Phrases of 2 to ``longest`` words that occur ``least`` times in their language.

    Returns the phrases (``key``, ``n``, and the parts that :func:`collocations` needs), the frequent words
    (``id``, ``lang``, ``word``, ``n``) and the number of words of each language.
    """
    spark = docs.sparkSession
    docs = in_short_batches(docs).select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                                         F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    parts = 1 << max(8, docs.rdd.getNumPartitions().bit_length())  # so a range of hashes stays small in memory
    dealt = staged(docs.mapInArrow(_dealt(parts), _DEALT), "shards", "shard")
    known = staged(dealt.where("shard = -1").select("part", "lang", "ids", "counts", "words").groupBy("part")
                   .applyInArrow(_frequent_words(least), "id long, lang string, word string, n long"), "words")
    totals = dealt.where("shard >= 0").groupBy("lang").agg(F.sum("n").alias("total"))
    bits = min(26, max(16, (16 * known.count()).bit_length()))  # at most 64 MB
    since = np.full(1 << bits, _NEVER, np.uint8)
    _mark(since, known.select(F.col("id").alias("key")), 0)

    counts, single, strong = scratch_path(spark, "counts"), "key long, size int, n long", np.full(1 << min(26, bits + 3), _NEVER, np.uint8)
    settled, step, last = [], 0, SHARDS
    while step < last:
        sent = spark.sparkContext.broadcast(since)
        rows = added(dealt.where(F.col("shard") == step % SHARDS).select("ids")
                     .mapInArrow(_counted(sent, step, longest, parts), _COUNTS)
                     .groupBy("size", "part").applyInArrow(_merged, _COUNTS), counts, step, "size")
        # what reaches the threshold has an equal share of it in one of the scans at least
        _mark(strong, rows.where(F.col("step") == step).select("size", "ids", "counts")
              .mapInArrow(_picked(-(-least // SHARDS)), single), step)
        sent.destroy()
        sent = spark.sparkContext.broadcast(strong)
        step += 1
        # shorter phrases had been counted in every shard before this round
        size = 1 + -(-step // SHARDS)
        reached = staged(rows.where(F.col("size") >= size).select("size", "ids", "counts").mapInArrow(_picked(1, sent), single)
                         .groupBy("key", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "reached")
        if _mark(since, reached.where(F.col("size") < longest), step):
            last = step + SHARDS  # longer phrases may have become due
        if step % SHARDS == 0:
            settled.append(reached.where(F.col("size") == size))
        sent.destroy()
    settled.append(reached.where(F.col("size") > size) if step % SHARDS == 0 else reached)
    reached = reduce(DataFrame.unionAll, settled).select("key", "n")
    sent, columns = spark.sparkContext.broadcast(since), _word_columns(longest)
    spelled, left = [], reached
    # Most frequent phrases stand in a small part of the texts already. Each part is as long as those before it
    # or longer, so a phrase that is still sought occurs there a few times, however many texts there are.
    for shards in ("shard = 0 AND part % 8 = 0", "shard = 0 AND part % 8 > 0", *(f"shard = {i}" for i in range(1, SHARDS))):
        wanted = np.full(len(since), _NEVER, np.uint8)
        if not _mark(wanted, left, 0) and spelled:
            break
        sought = spark.sparkContext.broadcast(wanted)
        spelled.append(staged(
            dealt.where(shards).select("ids")
            .mapInArrow(_spelled(sent, sought, longest), ", ".join(f"{c} long" for c in ["key", *columns]))
            .groupBy("key").agg(*(F.first(c).alias(c) for c in columns)).join(left, "key").select("key", "n", *columns), "spelled"))
        sought.destroy()
        left = left.join(spelled[-1], "key", "left_anti")
    sent.destroy()
    phrases = reduce(DataFrame.unionAll, spelled).mapInArrow(
        _parted(longest), "key long, n long, words array<long>, before array<long>, after array<long>, inside array<long>")
    return staged(phrases, "phrases"), known, totals


def collocations(docs: DataFrame, best: int = 2000, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """The ``best`` collocations of every language.

    ``docs`` needs ``text`` and ``lang``; other columns are not read. A null language is ``und``, a null text is
    empty. Phrases don't reach over punctuation or line ends. Of a phrase's cuts into two parts the one with
    the lowest score counts: 2,000,000 times its occurrences over those of both parts. A
    phrase is dropped if a longer one that holds it occurs at least 80% as often. Returns ``lang``, ``rank`` from 1,
    ``phrase``, ``a``, ``l``, ``r`` (occurrences of the phrase and of its parts), ``n`` (words of the language) and ``score``.
    Repeated rows count as often as they occur.
    """
    phrases, known, totals = frequent_phrases(docs, least, longest)
    parts = phrases.select("key", "n").unionAll(known.selectExpr("id", "n"))
    cuts = (phrases.selectExpr("key", "n AS a", "posexplode(arrays_zip(before, after)) AS (cut, part)")
            .selectExpr("key", "a", "cut", "part.before", "part.after")
            .join(parts.selectExpr("key AS before", "n AS l"), "before").join(parts.selectExpr("key AS after", "n AS r"), "after")
            .withColumn("score", F.expr("CAST(a AS decimal(20, 0)) * 2000000 DIV (l + r)"))
            .groupBy("key").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("lowest"))
            .selectExpr("key", "lowest.score", "lowest.a", "lowest.l", "lowest.r"))
    longer = phrases.select(F.explode("inside").alias("key"), "n").groupBy("key").agg(F.max("n").alias("longer"))
    spelled = (phrases.selectExpr("key", "posexplode(words) AS (at, id)").join(known.select("id", "lang", "word"), "id")
               .groupBy("key", "lang").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
               .select("key", "lang", F.array_join("words.word", " ").alias("phrase")))
    kept = staged(cuts.join(longer, "key", "left").where("longer IS NULL OR 5 * longer < 4 * a").join(spelled, "key"), "scored")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # most phrases of one language fall out before they meet in one task
    kept = kept.withColumn("part", F.expr("pmod(key, 64)"))
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= best)
    return (kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= best).join(totals, "lang")
            .selectExpr("lang", "rank", "phrase", "a", "l", "r", "total AS n", "score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return collocations(texts(spark, root))
