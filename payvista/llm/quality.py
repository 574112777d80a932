"""Quality rules: how far a text's characters and words lie from its language.

For every text the characters are counted by class, and the words by the most
common function words of its language. The reference of a language is what is usual
in its texts: every text counts the same however long it is, a source counts by the square root
of its texts, and medians keep out what only a minority of them looks like. A text is
kept if the Jensen-Shannon distance between its histograms and the reference stays
below a limit. Short texts have chance histograms, so they are judged by their length alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payvista.llm.staging import small, staged, texts
from payvista.llm.words import shingles, words

# The twenty most frequent function words of each language.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he his but".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "fr": "de la le et les des en un une du dans est que qui par pour au sur pas avec".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al".split(),
}
_SPACES = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
# Character classes by byte: lower case, upper case, digit, space, line end, sentence mark, other ASCII, other script.
_CLASS = np.array([4 if b == 10 else 3 if chr(b) in _SPACES else 7 if b > 127 else 0 if chr(b).islower()
                   else 1 if chr(b).isupper() else 2 if chr(b).isdigit() else 5 if chr(b) in ".,;:?'\"-()" else 6
                   for b in range(256)], dtype=np.uint8)
LETTER_LIMIT = 0.25
WORD_LIMIT = "0.18 + 0.8 / sqrt(n_words)"  # few words scatter more
_CLASSES, _COMMON = 8, 21  # bins of the two histograms; the last one of the words holds all others
_COLUMNS = ("doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, classes array<long>, common array<long>")


def repeated_words(hashes: np.ndarray, window: int = 3) -> int:
    """Number of words that lie in a window which occurs twice or more in the text."""
    if len(hashes) <= window:
        return 0
    _, place, count = np.unique(shingles(hashes, window), return_inverse=True, return_counts=True)
    inside = np.zeros(len(hashes), dtype=bool)
    again = np.flatnonzero(count[place] > 1)
    for step in range(window):
        inside[again + step] = True
    return int(inside.sum())


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    common = {lang: {w.encode(): i for i, w in enumerate(ws)} for lang, ws in COMMON_WORDS.items()}
    for batch in batches:
        rows = []
        for doc_id, lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            text = text or ""
            data = text.encode()
            hashes, _, _ = words(data)
            lines = [line for line in text.split("\n") if line.strip(_SPACES)]
            known = common.get(lang, {})
            found = np.bincount([known.get(w, len(known)) for w in data.lower().split()], minlength=_COMMON)
            rows.append((doc_id, lang, source, len(hashes), len(text) - sum(map(text.count, _SPACES)),
                         sum(map(text.count, _SYMBOLS)), len(lines) - len(set(lines)), repeated_words(hashes),
                         np.bincount(_CLASS[np.frombuffer(data, np.uint8)], minlength=_CLASSES), found))
        if rows:
            kinds = [pa.int64(), pa.string(), pa.string(), *[pa.int64()] * 5, pa.list_(pa.int64()), pa.list_(pa.int64())]
            names = [c.split()[0] for c in _COLUMNS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def js_distance(one: str, other: str) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms with the same bins; an empty one lies sqrt(1/2) from others."""
    share = "transform({0}, x -> x / greatest(1e-9D, aggregate({0}, 0D, (s, y) -> s + y)))"
    half = "aggregate(zip_with({0}, {1}, (p, q) -> IF(p > 0, p * log2(2 * p / (p + q)), 0D)), 0D, (s, x) -> s + x)"
    p, q = share.format(one), share.format(other)
    return F.expr(f"sqrt(greatest(0D, ({half.format(p, q)} + {half.format(q, p)}) / 2))")


def _shares(column: str, bins: int, summary: str) -> Column:
    """Array with the ``summary`` of each bin's share in the histogram ``column``."""
    total = f"greatest(1, aggregate({column}, 0L, (s, x) -> s + x))"
    return F.expr(f"array({', '.join(summary.format(f'{column}[{i}] / {total}') for i in range(bins))})")


def _across_sources(by_source: DataFrame, column: str, bins: int, summary: str) -> DataFrame:
    """One array for each language from those of its sources."""
    weighted = by_source.withColumn("weight", F.expr("CAST(ceil(sqrt(n)) AS bigint)"))
    return staged(weighted.groupBy("lang").agg(F.expr(
        f"array({', '.join(summary.format(f'{column}[{i}]') for i in range(bins))})").alias(column)), column)


def _references(passed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usual shares of the character classes and of the common words, for each language."""
    # rounded shares have few values, so exact medians stay small
    letters = _across_sources(
        passed.groupBy("lang", "source").agg(
            F.count("*").alias("n"),
            _shares("classes", _CLASSES, "percentile(round({}, 3), 0.5)").alias("usual_classes")),
        "usual_classes", _CLASSES, "percentile(round({}, 3), 0.5, weight)")
    # a common word is missing in many a short text, so its share is a mean, over texts with usual characters
    near = passed.join(small(letters), "lang").where(js_distance("classes", "usual_classes") <= LETTER_LIMIT)
    common = _across_sources(
        near.groupBy("lang", "source").agg(
            F.count("*").alias("n"), _shares("common", _COMMON, "avg({})").alias("usual_common")),
        "usual_common", _COMMON, "sum(weight * {}) / sum(weight)")
    return letters, common


def quality(docs: DataFrame) -> DataFrame:
    """Measures of every text and whether it is kept.

    ``docs`` needs ``doc_id`` (long), ``text`` and ``lang``, and may have ``source``; other
    columns are not read. A text fails the base rules with fewer than 50 words, or if more than half of its
    words lie in repeated windows of three. A text of a language without a word list is
    compared by character classes alone, with texts of that language and kind of script.
    Null texts count as empty.
    """
    source = F.col("source").cast("string") if "source" in docs.columns else F.lit(None).cast("string")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), source.alias("source"),
                       F.col("text").cast("string"))
    measured = staged(docs.mapInArrow(_measures, _COLUMNS), "measures")
    other_script = f"2 * classes[{_CLASSES - 1}] > aggregate(classes, 0L, (s, x) -> s + x)"
    unlisted = F.expr(f"concat(coalesce(lang, ''), IF({other_script}, ' other', ' latin'))")
    measured = (measured.withColumn("lang", F.when(F.col("lang").isin(*COMMON_WORDS), F.col("lang")).otherwise(unlisted))
                .withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")))
    letters, common = _references(measured.where("NOT base_failed"))
    none = "transform({}, x -> 0D)"  # where all texts of a language fail the base rules
    return (measured.join(small(letters), "lang", "left").join(small(common), "lang", "left")
            .withColumn("usual_classes", F.expr(f"coalesce(usual_classes, {none.format('classes')})"))
            .withColumn("usual_common", F.expr(f"coalesce(usual_common, {none.format('common')})"))
            .withColumn("letter_distance", js_distance("classes", "usual_classes"))
            .withColumn("word_distance", js_distance("common", "usual_common"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("letter_distance") <= LETTER_LIMIT)
                        & (F.col("word_distance") <= F.expr(WORD_LIMIT)))
            .drop("lang", "source", "classes", "common", "usual_classes", "usual_common"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    return quality(texts(spark, root))
