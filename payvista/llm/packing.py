"""Training sequences of related documents, packed by lexical retrieval.

Documents are dealt to shards of a few million tokens, in the order of the least
hash among their tokens, which similar texts tend to share. Every shard has an
inverted index with BM25 weights, whose document frequencies come from all documents. A sequence begins with a seed document; its best unused neighbours by
BM25 follow until the window is full. The last one is cut there, and its rest
begins the next sequence. So no window of a shard has padding but the last, and
that is split into windows whose lengths are powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvista.llm.staging import in_short_batches, staged, texts
from payvista.llm.tokens import END_OF_TEXT, tokenizer_path, word_tokens
from payvista.llm.words import mix

WINDOW = 4096
SHARD_TOKENS = 4_000_000
QUERY_TERMS = 24   # of a seed's tokens, those of the highest weight
_IDS = 1 << 16
_K1, _B = 1.2, 0.75
_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_HASH = mix(np.arange(_IDS, dtype=np.uint64)).view(np.int64)


def _tokenized(path: str):
    end = np.array([END_OF_TEXT], "<u2").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [found + end for found in encoder.ids(part.column(1).to_pylist())]
                least = [int(_HASH[np.frombuffer(i, "<u2")].min()) for i in ids]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(least), pa.array(ids, pa.binary())],
                                                 ["doc_id", "least", "ids"])
    return run


def distinct_tokens(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's distinct tokens in order: the document's place, the token, and how often it occurs there.

    One sort for many documents takes a fraction of the time of a sort for each.
    """
    places = np.repeat(np.arange(len(docs), dtype=np.uint64) << np.uint64(16), [len(d) for d in docs])
    found, counts = np.unique(places | np.concatenate(docs), return_counts=True)
    return (found >> np.uint64(16)).astype(np.int64), found.astype("<u2"), counts


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of a task's documents with each token."""
    seen = np.zeros(_IDS, np.int64)
    for batch in batches:
        if batch.num_rows:
            _, tokens, _ = distinct_tokens([np.frombuffer(ids.as_buffer(), "<u2") for ids in batch.column(0)])
            seen += np.bincount(tokens, minlength=_IDS)
    found = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["token", "documents"])


class Index:
    """Inverted index of a shard's documents with BM25 weights."""

    def __init__(self, docs: list[np.ndarray], rarity: np.ndarray, mean_length: float):
        lengths = np.array([len(d) for d in docs])
        owner, self._terms, count = distinct_tokens(docs)
        self._ends = np.cumsum(np.bincount(owner, minlength=len(docs)))
        self._weights = (rarity[self._terms] * count * (_K1 + 1)
                         / (count + _K1 * (1 - _B + _B * lengths[owner] / mean_length))).astype(np.float32)
        order = np.argsort(self._terms, kind="stable")
        self._owners, self._posted = owner[order], self._weights[order]
        self._starts = np.searchsorted(self._terms[order], np.arange(_IDS + 1))

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a query term with ``seed``, best first; ties by position."""
        at = slice(self._ends[seed - 1] if seed else 0, self._ends[seed])
        terms = self._terms[at][np.argsort(-self._weights[at], kind="stable")[:QUERY_TERMS]]
        lists = [slice(self._starts[t], self._starts[t + 1]) for t in terms]
        scores = np.bincount(np.concatenate([self._owners[s] for s in lists]),
                             np.concatenate([self._posted[s] for s in lists]), len(self._ends))
        found = np.flatnonzero((scores > 0) & unused)
        return found[np.argsort(-scores[found], kind="stable")]


def packing_order(lengths: list[int], index: Index, window: int) -> list[int]:
    """Order in which a shard's documents follow each other, each window filled from one seed's neighbours."""
    unused, order, filled, seed, next_seed = np.ones(len(lengths), bool), [], 0, None, 0

    def take(doc: int) -> int:
        unused[doc] = False
        order.append(doc)
        return filled + lengths[doc]

    while True:
        if seed is None:
            while next_seed < len(lengths) and not unused[next_seed]:
                next_seed += 1
            if next_seed == len(lengths):
                return order
            seed = next_seed
            filled = take(seed)
        end, last = -(-filled // window) * window, None
        for other in index.neighbours(seed, unused) if filled < end else ():
            filled = take(int(other))
            if filled >= end:
                last = int(other)  # its rest begins the next window
                break
        seed = last


def window_ends(total: int, window: int) -> np.ndarray:
    """Ends of the windows over ``total`` tokens; what fills no window is split into powers of two."""
    full, rest = divmod(total, window)
    sizes = [window] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    return np.cumsum(sizes, dtype=np.int64)


def _packed(rarity: np.ndarray, mean_length: float, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(i, b) for batch in batches for i, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
        if not rows:
            return
        rows.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))  # the same order if the task runs again
        docs = [np.frombuffer(ids, "<u2") for _, ids in rows]
        lengths = [len(d) for d in docs]
        order = packing_order(lengths, Index(docs, rarity, mean_length), window)
        ends = window_ends(sum(lengths), window)
        first_id, at, sequence, offset, out = TaskContext.get().partitionId() << 32, 0, 0, 0, []
        for doc in order:
            start = 0
            while start < lengths[doc]:
                length = int(min(lengths[doc] - start, ends[sequence] - at))
                out.append((rows[doc][0], start, length, lengths[doc], first_id + sequence, offset,
                            docs[doc][start:start + length].astype("<u4").tobytes()))
                start, at, offset = start + length, at + length, offset + length
                if at == ends[sequence]:
                    sequence, offset = sequence + 1, 0
            if len(out) >= 1000:
                yield _pieces(out)
                out = []
        if out:
            yield _pieces(out)
    return run


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    kinds = [pa.int64()] * 6 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def packed(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pack whole documents into sequences of ``window`` tokens.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are not read.
    ``tokenizer`` is the path of a vocabulary of at most 65,536 ids that drops white space.
    Every document ends with id 2; a null or empty text is that id alone. Returns
    a row for each piece of a document: ``start`` and ``length`` in its tokens, its
    ``doc_tokens``, the ``sequence_id`` and the ``offset`` there, and ``ids``
    (little-endian 32-bit numbers). Repeated rows are packed as often as they occur.
    """
    path = tokenizer or tokenizer_path("word_bpe_49k.json")
    docs = in_short_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    tokens = staged(docs.mapInArrow(_tokenized(path), "doc_id long, least long, ids binary"), "tokens")
    documents, total = tokens.selectExpr("count(*)", "coalesce(sum(octet_length(ids)) DIV 2, 0)").first()
    seen = np.zeros(_IDS, np.int64)
    for token, count in (tokens.select("ids").mapInArrow(_frequencies, "token long, documents long")
                         .groupBy("token").agg(F.sum("documents")).collect()):  # a row for each id of the vocabulary
        seen[token] = count
    rarity = np.log1p((documents - seen + 0.5) / (seen + 0.5))
    shards = max(1, -(-total // SHARD_TOKENS))
    return (tokens.repartitionByRange(shards, "least", "doc_id").select("doc_id", "ids")
            .mapInArrow(_packed(rarity, total / max(1, documents), window), _PIECES))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every token of the documents in the packed sequences, with checksums."""
    return packed(texts(spark, root)).withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
