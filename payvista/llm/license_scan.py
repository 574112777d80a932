"""Licence notices in documents, by a positional index of their rarest words.

Everything here is DataFrame and SQL functions. Each notice has a key phrase that must
stand in a text. The phrase is looked up under its rarest word, the one with the highest
inverse document frequency over all documents: where a text has that word, the phrase's
other words must stand at their relative positions. So no place is missed, and common
words cost nothing. Around a key phrase, the words of the whole notice are then looked for
where the notice has them, up to two words off; they count by their rarity.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payvista.llm.staging import texts

# Phrases that name a licence by themselves, with its label.
NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# More specific licences and longer notices: label, key phrase, and the notice, which holds the key phrase.
NOTICES = [
    ("cc-by-nc", "cc by nc", "cc by nc"),
    ("cc-by-nd", "cc by nd", "cc by nd"),
    ("cc-by-sa", "cc by sa", "cc by sa"),
    ("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license", "gnu affero general public license"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
    ("gpl", "redistribute it and or modify it", "this program is free software you can redistribute it and or modify it "
     "under the terms of the gnu general public license as published by the free software foundation"),
    ("apache", "except in compliance with the license", "you may not use this file except in compliance with the license"),
    ("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person "
     "obtaining a copy of this software and associated documentation files"),
    ("bsd", "source and binary forms", "redistribution and use in source and binary forms with or without modification "
     "are permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute", "permission to use copy modify and or distribute this "
     "software for any purpose with or without fee is hereby granted"),
    ("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
]
LEAST = 0.8   # share of a notice's words, by rarity, that must stand in their places
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words() -> Column:
    """Words of a text: letters, digits and all characters beyond ASCII; words within ASCII in lower case."""
    found = F.array_remove(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), _BETWEEN), "")
    return F.transform(found, lambda w: F.when(F.octet_length(w) == F.length(w), F.lower(w)).otherwise(w))


def _array(words: list[str]) -> str:
    return f"array({', '.join(repr(w) for w in words)})"


def rarity(docs: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every word of the notices, over all of ``docs``."""
    vocabulary = sorted({w for phrase in [*NAMES, *(n[2] for n in NOTICES)] for w in phrase.split()})
    # one row for each word of the notices
    seen = dict(docs.select(F.explode(F.array_distinct(F.filter(_words(), lambda w: w.isin(vocabulary)))).alias("word"))
                .groupBy("word").count().collect())
    total = docs.count()
    return {w: math.log((total + 1) / (seen.get(w, 0) + 0.5)) for w in vocabulary}


def scan(docs: DataFrame) -> DataFrame:
    """Licences of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Returns ``doc_id``,
    ``n_words``, ``places`` (``phrase``, a position in the list of key phrases, and ``start``, its first word; in
    text order), ``names`` (labels of the phrases in ``NAMES`` that occur), ``labels`` (those
    and the ones whose notices stand in the text) and ``score``, which is 0 without a key phrase and nears 1
    the more rare licence words stand in their places. Null and empty texts have no words
    and no labels. Repeated rows stay repeated.
    """
    idf = rarity(docs)
    phrases = [*NAMES, *(key for _, key, _ in NOTICES)]
    index: dict[str, list[str]] = {}
    for number, phrase in enumerate(phrases):
        ws = phrase.split()
        rarest = max(range(len(ws)), key=lambda i: (idf[ws[i]], -i))
        others = "".join(f" AND get(words, at + {i - rarest}) = '{w}'" for i, w in enumerate(ws) if i != rarest)
        index.setdefault(ws[rarest], []).append(
            f"CASE WHEN word = '{ws[rarest]}'{others} THEN named_struct('phrase', {number}, 'start', at - {rarest}) END")
    posted = ", ".join(lookup for found in index.values() for lookup in found)
    rare = ", ".join(repr(w) for w in index)
    places = F.expr(f"""filter(flatten(filter(transform(words, (word, at) ->
        CASE WHEN word IN ({rare}) THEN array({posted}) END), x -> x IS NOT NULL)), x -> x IS NOT NULL)""")

    notices = []
    for number, (label, phrase, notice) in enumerate([(label, p, p) for p, label in NAMES.items()] + NOTICES):
        ws = notice.split()
        before = len(notice[:notice.index(phrase)].split())
        notices.append(f"named_struct('label', '{label}', 'phrase', {number}, 'before', {before}, 'words', {_array(ws)}, "
                       f"'idf', array({', '.join(f'{idf[w]:.6f}D' for w in ws)}), 'all', {sum(idf[w] for w in ws):.6f}D)")
    near = ", ".join(f"get(words, p.start - n.before + i + {step})" for step in range(-2, 3))
    # rarity of the notice's words that stand in their places around each key phrase
    weights = F.expr(f"""flatten(transform(places, p -> transform(filter(array({', '.join(notices)}), n -> n.phrase = p.phrase),
        n -> named_struct('label', n.label, 'all', n.all, 'found', aggregate(transform(n.words, (w, i) ->
            IF(array_contains(array_compact(array({near})), w), n.idf[i], 0D)), 0D, (s, x) -> s + x)))))""")
    names = ", ".join(f"'{label}'" for label in NAMES.values())
    return (docs.select("doc_id", _words().alias("words")).withColumn("places", places)
            .withColumn("notices", weights)
            .select("doc_id", F.size("words").cast("long").alias("n_words"), "places",
                    F.expr(f"array_sort(array_distinct(transform(filter(places, p -> p.phrase < {len(NAMES)}), "
                           f"p -> array({names})[p.phrase])))").alias("names"),
                    F.expr(f"array_sort(array_distinct(transform(filter(notices, n -> n.found >= {LEAST}D * n.all), "
                           "n -> n.label)))").alias("labels"),
                    F.expr("coalesce(array_max(transform(notices, n -> n.found / (n.found + 10))), 0D)").alias("score")))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences of all documents, and where the phrases that name one stand."""
    named = f"filter(places, p -> p.phrase < {len(NAMES)})"
    return scan(texts(spark, root)).selectExpr(
        "doc_id", "n_words", f"CAST(size({named}) AS bigint) AS n_base",
        f"CAST(array_min({named}.start) AS bigint) AS first_word",
        f"CAST(array_max({named}.start) AS bigint) AS last_word",
        "array_join(names, ',') AS base_labels", "array_join(labels, ',') AS labels", "score")
