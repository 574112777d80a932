"""Exact ranked search of documents by their words, with range-maximum tables.

For each term of the queries a block of documents has a posting list with the impact of
the term on every document that holds it, and a sparse table over that list: the place
of the greatest impact in every run whose length is a power of two. Two look-ups give the
greatest impact in any interval of documents, and their sum over a query's terms bounds the
score of every document there. A search begins with the whole block. The intervals with the highest
bounds are taken first; each is split at the document with the greatest single contribution, which is scored exactly.
It ends when no interval's bound can enter the best documents found so far. Those are carried
from block to block in a task, so later blocks are mostly cut off early.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payvista.llm.staging import in_short_batches, staged, texts
from payvista.llm.words import words

BEST = 20
BLOCK_POSTINGS = 1_000_000  # bounds the memory of a task
QUERIES_AT_ONCE = 2_000     # queries beyond that are searched in further passes over the postings
_STEP = 64                  # intervals split at once
# A-Z in lower case, all other ASCII characters but letters and digits as spaces, the rest as it is.
_FOLD = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def term_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's terms (runs of letters, digits and characters beyond ASCII), in order."""
    return words((text or "").encode().translate(_FOLD))[0]


def _postings(terms: np.ndarray):
    """For every document its number of terms, and which of the sorted ``terms`` it has how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, held, counts = [], [], []
            for text in batch.column(1):
                found = term_hashes(text.as_py())
                at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
                term, count = np.unique(at[terms[at] == found], return_counts=True)
                sizes.append(len(found))
                held.append(term.astype("<i4").tobytes())
                counts.append(count.astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(held, pa.binary()),
                                              pa.array(counts, pa.binary())], ["doc_id", "n", "terms", "counts"])
    return run


def _frequencies(n_terms: int):
    """The number of a task's documents with each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(n_terms, np.int64)
        for batch in batches:
            for held in batch.column(0):
                seen[np.frombuffer(held.as_buffer(), "<i4")] += 1
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["term", "documents"])
    return run


class Block:
    """Posting lists of some documents, in order of their ids, with a sparse table over each."""

    def __init__(self, owner: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int, n_terms: int):
        order = np.lexsort((owner, term))
        self.n_docs, self.impact = n_docs, impact[order]
        self.place = term[order].astype(np.int64) * n_docs + owner[order]  # ascending over all lists
        self.lists = np.searchsorted(self.place, np.arange(n_terms + 1) * n_docs)
        # One table for all lists: an interval never leaves its own list, so what spans two is never read.
        longest = int(np.diff(self.lists).max(initial=1))
        self.greatest = np.zeros((longest.bit_length(), len(order)), np.int32)
        self.greatest[0] = np.arange(len(order))
        for level in range(1, len(self.greatest)):
            half, runs = 1 << level - 1, len(order) - (1 << level) + 1
            one, other = self.greatest[level - 1, :runs], self.greatest[level - 1, half:half + runs]
            self.greatest[level, :runs] = np.where(self.impact[other] > self.impact[one], other, one)

    def most(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and size of the greatest impact among the postings from ``low`` to ``high``; 0 where there are none."""
        length = high - low
        level = np.frexp(np.maximum(length, 1))[1] - 1
        one = self.greatest[level, np.minimum(low, len(self.impact) - 1)]
        other = self.greatest[level, np.maximum(high - (1 << level), 0)]
        one = np.where(self.impact[other] > self.impact[one], other, one)
        return one, np.where(length > 0, self.impact[one], 0)


def search(block: Block, terms: np.ndarray, times: np.ndarray, best: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``best`` documents of a block for a query, and perhaps more, with their scores.

    ``terms`` are the query's distinct terms and ``times`` how often it has each. Of equal scores the
    earlier documents are found for certain. Documents that score ``floor`` or less may be left out.
    """
    low, high = block.lists[terms][None], block.lists[terms + 1][None]
    start = np.zeros(1, np.int64)
    place, impact = block.most(low, high)
    bound = (impact * times).sum(1)
    docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    last = -1  # the last document of the best ones, once there are enough
    while True:
        open_ = (bound > floor) | ((bound == floor) & (start < last))
        if not open_.all():
            low, high, start, place, impact, bound = (x[open_] for x in (low, high, start, place, impact, bound))
        if not len(bound):
            return docs, scores
        rest = np.zeros(0, np.int64)
        now = np.arange(len(bound))
        if len(bound) > _STEP:
            order = np.lexsort((start, -bound))
            now, rest = order[:_STEP], order[_STEP:]
        l, h = low[now], high[now]
        split = place[now, (impact[now] * times).argmax(1)]
        doc = block.place[split] % block.n_docs
        middle = np.searchsorted(block.place, terms * block.n_docs + doc[:, None])
        here = (middle < h) & (block.place[np.minimum(middle, len(block.place) - 1)] == terms * block.n_docs + doc[:, None])
        score = (np.where(here, block.impact[np.minimum(middle, len(block.impact) - 1)], 0) * times).sum(1)
        docs, scores = np.append(docs, doc), np.append(scores, score)
        if len(docs) >= best:
            order = np.lexsort((docs, -scores))[:best]
            docs, scores = docs[order], scores[order]
            if scores[-1] > floor or last >= 0:
                floor, last = max(floor, int(scores[-1])), int(docs[-1])
        new_low, new_high = np.concatenate((l, middle + here)), np.concatenate((middle, h))
        new_place, new_impact = block.most(new_low, new_high)
        low, high = np.concatenate((low[rest], new_low)), np.concatenate((high[rest], new_high))
        start = np.concatenate((start[rest], start[now], doc + 1))
        place, impact = np.concatenate((place[rest], new_place)), np.concatenate((impact[rest], new_impact))
        bound = np.concatenate((bound[rest], (new_impact * times).sum(1)))


def _searched(queries: list[tuple], weight: np.ndarray, total: int, length: int, best: int, block_postings: int):
    """Best documents of a task for each query; ``queries`` has distinct terms and their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]

        def add(rows: list[tuple]) -> None:
            ids, sizes = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
            order = np.argsort(ids, kind="stable")
            held = [np.frombuffer(rows[i][2], "<i4") for i in order]
            owner = np.repeat(np.arange(len(rows)), [len(h) for h in held])
            term, count = np.concatenate(held), np.concatenate([np.frombuffer(rows[i][3], "<i4") for i in order]).astype(np.int64)
            long = 75 + 25 * sizes[order] * total // length
            impact = weight[term] * (1_000_000_000 * count // (1000 * count + 12 * long[owner]))
            block = Block(owner, term, impact, len(rows), len(weight))
            for i, (terms, times) in enumerate(queries):
                known, known_scores = found[i]
                # an equal score may still win by its id
                floor = max(0, int(known_scores[-1]) - 1) if len(known) >= best else 0
                docs, scores = search(block, terms, times, best, floor)
                docs, scores = np.append(known, ids[order][docs]), np.append(known_scores, scores)
                top = np.lexsort((docs, -scores))[:best]
                found[i] = docs[top], scores[top]

        rows, postings = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                rows.append(row)
                postings += len(row[2]) // 4
                if postings >= block_postings:
                    add(rows)
                    rows, postings = [], 0
        if rows:
            add(rows)
        sizes = [len(d) for d, _ in found]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(found)), sizes)), pa.array(np.concatenate([d for d, _ in found])),
                 pa.array(np.concatenate([s for _, s in found]))], ["query", "doc_id", "score"])
    return run


def ranked(docs: DataFrame, items: DataFrame, best: int = BEST, block_postings: int = BLOCK_POSTINGS) -> DataFrame:
    """The ``best`` documents for each item, by a whole-number form of BM25.

    ``docs`` needs ``doc_id`` (long, a key) and ``text``, ``items`` needs ``item_id`` and ``text``; other
    columns are not read. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``. Only
    scores above 0 count, and equal ones are ranked by id. Null and empty texts have no terms. Documents without an
    id are left out. An item that occurs twice with the same text is one item; with two texts, the id
    gets the best documents of both.
    """
    docs = in_short_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    # the items are a stated set of queries, searched for in all documents
    asked = [(r[0], term_hashes(r[1])) for r in items.select("item_id", F.col("text").cast("string")).distinct().collect()]
    asked = sorted((a for a in asked if len(a[1])), key=lambda a: (str(a[0]), a[1].tobytes()))
    kind, found = items.schema["item_id"].dataType, []
    for at in range(0, max(len(asked), 1), QUERIES_AT_ONCE):
        part = asked[at:at + QUERIES_AT_ONCE]
        terms = np.unique(np.concatenate([np.zeros(1, np.uint64), *(h for _, h in part)]))
        queries = [tuple(np.unique(np.searchsorted(terms, h), return_counts=True)) for _, h in part]
        held = staged(docs.mapInArrow(_postings(terms), "doc_id long, n long, terms binary, counts binary"), "postings")
        total, length = held.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
        held = held.where("octet_length(terms) > 0")
        seen = np.zeros(len(terms), np.int64)
        for term, count in (held.select("terms").mapInArrow(_frequencies(len(terms)), "term long, documents long")
                            .groupBy("term").agg(F.sum("documents")).collect()):  # a row for each term of the queries
            seen[term] = count
        weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * int(df) + 1))) for df in seen], np.int64)
        ids = F.array(*(F.lit(a[0]).cast(kind) for a in part or [(None,)]))
        found.append(held.mapInArrow(_searched(queries, weight, total, length, best, block_postings),
                                     "query long, doc_id long, score long")
                     .select(F.get(ids, F.col("query")).alias("item_id"), "doc_id", "score"))
    scores = reduce(DataFrame.unionAll, found)
    if len({a[0] for a in asked}) < len(asked):
        scores = scores.groupBy("item_id", "doc_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best) \
        .select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents nearest to each benchmark item."""
    return ranked(texts(spark, root), texts(spark, root, "benchmark"))
