"""Near-duplicate documents by one-permutation MinHash.

Texts are compared by their sets of word shingles. Texts with equal sets form a
class, and one document stands for each class. A set is hashed once; its smallest
hash in each of 128 ranges is its signature, and an empty range borrows from
another one chosen by a fixed hash (optimal densification). Runs of four values
are the keys of 32 buckets: of two sets with similarity 0.8, one pair in 20
million shares none. In every bucket the first member is the centre, and only the pairs of
a member with the centre are compared, on their full sets. So the pairs grow with
the documents, not with the square of a group's size. Where the other members of a
bucket then lie in several components, they are joined exactly on their rarest
shingles: two sets of similarity 0.8 share one of the rarest fifth of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvista.llm.links import components
from payvista.llm.staging import in_short_batches, small, staged, texts
from payvista.llm.words import mix, shingles, words

BINS, ROWS = 128, 4
_EDGES = (np.arange(BINS, dtype=np.uint64) << np.uint64(57))
# Where an empty bin looks for a value: attempt by bin.
_PROBES = (mix(np.arange(1, 64 * BINS + 1, dtype=np.uint64)) % np.uint64(BINS)).astype(np.int64).reshape(64, BINS)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles, A-Z lower-cased."""
    return np.unique(shingles(words((text or "").encode().lower())[0], size))


def bucket_keys(hashes: np.ndarray) -> np.ndarray:
    """One key for each band of the densified signature of a sorted, non-empty set."""
    at = np.searchsorted(hashes, _EDGES)
    ends = np.append(at[1:], len(hashes))
    full = at < ends
    source = np.arange(BINS)
    for probe in _PROBES:
        empty = ~full[source]
        if not empty.any():
            break
        source[empty] = probe[empty]
    source[~full[source]] = np.flatnonzero(full)[0]
    signature = hashes[at[source]].reshape(-1, ROWS)
    key = np.arange(1, len(signature) + 1, dtype=np.uint64)
    for value in signature.T:
        key = mix(key ^ value)
    return key.view(np.int64)


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, keys = [], [], []
            for text in batch.column(1):
                found = shingle_set(text.as_py(), size)
                counts.append(len(found))
                digests.append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                keys.append(bucket_keys(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "keys"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), size).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "shingles"])
    return run


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are similar enough."""
    return (pairs.join(sets.selectExpr("doc_id AS a", "shingles AS left_set"), "a")
            .join(sets.selectExpr("doc_id AS b", "shingles AS right_set"), "b")
            .select("a", "b", "left_set", "right_set")
            .mapInArrow(_similar(percent), "a long, b long"))


def _exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, group, found in zip(*batch.columns):
            shingle = np.frombuffer(found.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(doc, len(shingle)), pa.repeat(group, len(shingle)),
                 pa.repeat(pa.scalar(len(shingle), pa.int64()), len(shingle)), pa.array(shingle)],
                ["doc_id", "component", "n", "shingle"])


def _by_rare_shingles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that can be similar enough, none left out.

    ``members`` has ``doc_id`` and ``component``. Shingles are ordered from rare to
    frequent. Similar sets share one within the first part of both, and from the
    first shared one on, both must be long enough to hold all that they need to share.
    """
    rows = staged(members.join(sets, "doc_id").select("doc_id", "component", "shingles")
                  .mapInArrow(_exploded, "doc_id long, component long, n long, shingle long"), "shingles")
    common = rows.groupBy("shingle").agg(F.count("*").alias("documents")).where("documents > 1")
    firsts = staged(
        rows.join(common, "shingle").groupBy("doc_id", "component", "n")
        .agg(F.sort_array(F.collect_list(F.struct("documents", "shingle"))).alias("shared"))
        .withColumn("alone", F.expr("n - size(shared)"))
        .withColumn("first", F.expr(f"n - ({percent} * n + 99) DIV 100 + 1 - alone")).where("first > 0")
        .selectExpr("doc_id", "component", "n", "alone", "posexplode(slice(shared, 1, CAST(first AS int))) AS (at, s)")
        .selectExpr("doc_id", "component", "n", "n - alone - at AS rest", "s.shingle"), "rare")
    one, other = firsts.alias("one"), firsts.alias("other")
    return one.join(other, F.expr(f"""one.shingle = other.shingle AND one.doc_id > other.doc_id
        AND one.component <> other.component
        AND {100 + percent} * least(one.rest, other.rest) >= {percent} * (one.n + other.n)""")) \
        .selectExpr("one.doc_id AS a", "other.doc_id AS b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (long, a key) and ``text``; other columns are not
    read. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links) and ``kept`` (whether that is the document itself).
    Null, empty and blank texts have no shingles and are linked with nothing.
    Repeated rows stay repeated. An empty table gives an empty result.
    """
    docs = in_short_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = staged(docs.mapInArrow(_signatures(shingle_words),
                                    "doc_id long, n_shingles long, digest binary, keys array<long>"), "signatures")
    classes = staged(signed.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("member")),
                     "classes")
    keys = signed.join(classes, F.col("doc_id") == F.col("member"), "left_semi") \
        .select(F.col("doc_id").alias("member"), F.explode("keys").alias("key"))
    shared = staged(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "buckets")
    buckets = staged(keys.join(shared, "key"), "members")
    ids = staged(buckets.selectExpr("member AS doc_id").distinct(), "candidates")
    sets = staged(docs.join(small(ids), "doc_id", "left_semi")
                  .mapInArrow(_sets(shingle_words), "doc_id long, shingles binary"), "sets")
    centres = buckets.groupBy("key").agg(F.min("member").alias("b"))
    pairs = staged(buckets.join(centres, "key").where("member > b").selectExpr("member AS a", "b").distinct(), "pairs")
    links = staged(_confirmed(pairs, sets, percent), "similar")
    groups = components(links)
    # The centre of a bucket is done with it: it has been compared with all the others.
    rest = staged(buckets.join(centres, "key").where("member > b")
                  .join(groups, F.col("member") == F.col("node"), "left")
                  .selectExpr("key", "member AS doc_id", "coalesce(component, member) AS component"), "rest")
    mixed = rest.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select("key")
    members = staged(rest.join(mixed, "key", "left_semi").select("doc_id", "component").distinct(), "unlinked")
    pairs = staged(_by_rare_shingles(members, sets, percent), "pairs")
    found = staged(_confirmed(pairs, sets, percent), "similar")
    if not found.isEmpty():
        groups = components(links.unionAll(found))
    out = signed.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left") \
        .join(groups, F.col("member") == F.col("node"), "left")
    return out.selectExpr("doc_id", "n_shingles", "coalesce(component, member, doc_id) AS component_id") \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-identical documents, by two-word shingles."""
    return near_duplicates(texts(spark, root), shingle_words=2)
