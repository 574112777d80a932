"""Ranked search against scores of all documents, on texts that the tests make up."""

import math
import random
import re
from collections import Counter

import pytest

from payvista.llm.lexical_search import ranked

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [None, "", " .-\n", "w1", "W1_w2", "É é w3 w3", "w4 " * 50_000]


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(texts, items, best):
    docs = [(i, Counter(terms(t))) for i, t in enumerate(texts) if terms(t)]
    total, length = len(docs), sum(c.total() for _, c in docs)
    held = Counter(t for _, c in docs for t in c)
    weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for t, n in held.items()}
    out = set()
    for item, text in set(items):
        scores = []
        for i, c in docs:
            m = 100 - 25 + 25 * c.total() * total // length
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t]), i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:best], 1)}
    return out


@pytest.mark.parametrize("block_postings", [40, 700, 1_000_000])
def test_search_equals_scores_of_all_documents(spark, block_postings):
    rng = random.Random(2)

    def text(n):
        return " ".join(f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(n))

    texts = ODD + [text(rng.randrange(1, 60)) for _ in range(500)]
    texts += [texts[20]] * 150 + [texts[21] + " w5"] * 50  # many equal scores
    items = [(i, text(rng.randrange(1, 30))) for i in range(30)] + [(30, None), (31, "unknown"), (32, texts[20]), (32, texts[20])]
    # the extra columns have names that the operator uses itself
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, score int, rank string")
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int")
    rows = ranked(docs.repartition(3), asked, best=7, block_postings=block_postings).collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == expected(texts, items, 7)


def test_items_with_one_id_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, "two three"), (None, "one three"), (4, "four")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "one"), ("a", "three"), (None, "two")], "item_id string, text string")
    found = {(r.item_id, r["rank"], r.doc_id) for r in ranked(docs, items).collect()}
    assert found == {("a", 1, 1), ("a", 2, 2), (None, 1, 1), (None, 2, 2)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked(docs.limit(0), items).count() == 0
    assert ranked(docs, items.limit(0)).count() == 0
