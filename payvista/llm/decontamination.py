"""Benchmark items that stand in documents, found by SimHash and confirmed exactly.

Everything here is DataFrame and SQL functions. An item can only be similar to a
window of a document that shares a word shingle with it. Each shared shingle says where the
window lies: it starts as far before the shingle as the item does and has the
item's length. Windows and items get 64-bit SimHash fingerprints of their words. Two
fingerprints within 19 bits agree within 4 bits on one of four 16-bit blocks;
so every item is indexed under all blocks within 4 bits of its own, and an equality
join finds all fingerprints within the radius. Weighted shingle similarity then
decides: the shingles that both texts have, counted as often as they occur in
both, over those that either has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payvista.llm.staging import small, staged, texts

RADIUS = 19
_SPACES = " \t\n\v\f\r"


def _words(text: str) -> Column:
    """Lower-cased words of a text; one empty word if it has none."""
    return F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(_SPACES)), f"[{_SPACES}]+")


def _shingles(words: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words; a shorter text is one run."""
    run = ", ".join(f"{words}[i + {k}]" for k in range(size))
    return F.expr(f"CASE WHEN size({words}) < {size} THEN array(xxhash64(array_join({words}, ' '))) "
                  f"ELSE transform(sequence(0, size({words}) - {size}), i -> xxhash64({run})) END")


def _fingerprint(words: str) -> Column:
    """SimHash: a bit is set if it is set in the hashes of more than half of the words."""
    return F.expr(f"""aggregate(sequence(0, 63), 0L, (f, k) -> f | shiftleft(CAST(2 * aggregate(
        transform({words}, w -> xxhash64(w)), 0, (n, h) -> n + getbit(h, k)) > size({words}) AS bigint), k))""")


# Shingles of both texts, counted as often as they occur in both, over those of either.
_SIMILARITY = """aggregate(array_distinct(window_shingles), 0, (n, s) -> n + least(
    size(filter(window_shingles, x -> x = s)), size(filter(item_shingles, x -> x = s))))"""


def _block(k: str) -> str:
    return f"CAST(shiftrightunsigned(fingerprint, 16 * {k}) & 65535 AS int)"


def contaminated(docs: DataFrame, items: DataFrame, shingle_words: int = 5, least: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that stands in it, whole or nearly so.

    ``docs`` needs ``doc_id`` (long, a key) and ``text``, ``items`` needs
    ``item_id`` and ``text``; other columns are not read. Returns ``doc_id``,
    ``item_id``, ``start`` (word position of the most similar window, the first of equals) and
    ``similarity``. Null, empty and blank texts match nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long"), _words("text").alias("words"))
    items = (items.select("item_id", _words("text").alias("words")).where("words[0] <> ''")
             .withColumns({"item_shingles": _shingles("words", shingle_words), "fingerprint": _fingerprint("words")})
             .selectExpr("item_id", "size(words) AS n_words", "item_shingles", "fingerprint"))
    items = staged(items, "items")
    parts = staged(items.selectExpr("n_words", "posexplode(item_shingles) AS (offset, shingle)").distinct(), "shingles")
    runs = docs.select("doc_id", F.posexplode(_shingles("words", shingle_words)).alias("at", "shingle"))
    # an item shorter than a shingle is one run, so runs of its length are looked up as well
    for (size,) in items.where(f"n_words < {shingle_words}").select("n_words").distinct().collect():
        run = ", ".join(f"words[i + {k}]" for k in range(size))
        runs = runs.unionAll(docs.where(f"size(words) > {size}").select("doc_id", F.posexplode(F.expr(
            f"transform(sequence(0, size(words) - {size}), i -> xxhash64(concat_ws(' ', {run})))")).alias("at", "shingle")))
    hits = (runs.join(small(parts), "shingle")
            .selectExpr("doc_id", "greatest(at - offset, 0) AS start", "n_words + least(at - offset, 0) AS length")
            .distinct())
    places = staged(hits.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("places")), "places")
    windows = (docs.join(small(places, 100_000), "doc_id").select("doc_id", "words", F.explode("places").alias("p"))
               .selectExpr("doc_id", "p.start", "slice(words, p.start + 1, p.length) AS words")
               .withColumns({"window_shingles": _shingles("words", shingle_words),
                             "fingerprint": _fingerprint("words")}).drop("words"))
    near = items.selectExpr("item_id", "item_shingles", "fingerprint AS item_fingerprint", "fingerprint") \
        .withColumn("block", F.explode(F.expr("sequence(0, 3)"))) \
        .withColumn("flips", F.explode(F.expr("filter(sequence(0, 65535), m -> bit_count(m) <= 4)"))) \
        .selectExpr("item_id", "item_fingerprint", "block", f"{_block('block')} ^ flips AS key")
    windows = staged(windows, "windows")
    pairs = (windows.select("fingerprint").distinct().select("fingerprint", F.posexplode(F.array(
        *(F.expr(_block(str(k))) for k in range(4)))).alias("block", "key"))
        .join(small(staged(near, "blocks")), ["block", "key"])
        .where(f"bit_count(fingerprint ^ item_fingerprint) <= {RADIUS}")
        .select("fingerprint", "item_id").distinct())
    return (windows.join(small(staged(pairs, "pairs")), "fingerprint")
            .join(small(items.select("item_id", "item_shingles"), 10_000), "item_id")
            .withColumn("shared", F.expr(_SIMILARITY))
            .withColumn("similarity", F.expr("shared / (size(window_shingles) + size(item_shingles) - shared)"))
            .where(F.col("similarity") >= least)
            .groupBy("doc_id", "item_id").agg(F.expr("max_by(start, struct(similarity, -start)) AS start"),
                                              F.max("similarity").alias("similarity")))


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = staged(contaminated(docs, items).select("doc_id").distinct(), "contaminated")
    return docs.join(small(found), "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item."""
    return contaminated(texts(spark, root), texts(spark, root, "benchmark"))
