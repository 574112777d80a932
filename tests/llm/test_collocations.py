"""Collocations against counts of all phrases, on texts that the tests make up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from payvista.llm.collocations import Phrases, collocations, summed
from payvista.llm.staging import added, made
from payvista.session import scratch_path

ODD = [(None, None), ("en", None), ("en", ""), ("en", " .,\n"), (None, "a b a b a b. a b"), ("en", "x x x x " * 5000), ("und", "a\tb A B")]


def expected(rows, least, best):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            ws = tuple(re.findall("[^ \t]+", piece))
            total[lang or "und"] += len(ws)
            counts[lang or "und"].update(ws[i:i + k] for k in range(1, 5) for i in range(len(ws) - k + 1))
    out = set()
    for lang, seen in counts.items():
        found = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        scores = []
        for p, a in found.items():
            if any(5 * b >= 4 * a for q, b in found.items() if len(q) > len(p)
                   and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))):
                continue
            score, _, l, r = min((2_000_000 * a // (seen[p[:k]] + seen[p[k:]]), k, seen[p[:k]], seen[p[k:]])
                                 for k in range(1, len(p)))
            scores.append((-score, -a, " ".join(p).encode(), l, r))
        out |= {(lang, rank, p.decode(), -a, l, r, total[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scores)[:best], 1)}
    return out


def frame(spark, rows):
    # the extra columns have names that the operator uses itself
    return spark.createDataFrame([(i, *r, 1, "x") for i, r in enumerate(rows)],
                                 "doc_id long, lang string, text string, n int, phrase string")


def test_collocations_equal_counts_of_all_phrases(spark):
    rng = random.Random(3)
    fixed = ["new york city hall", "of the", "state of the art", "É été"]

    def text():
        parts = [rng.choice(fixed) if rng.random() < 0.2 else f"W{int(rng.paretovariate(0.9)) % 40}" for _ in range(rng.randrange(60))]
        return "".join(p + rng.choice([" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for p in parts)

    rows = ODD + [(rng.choice(["en", "en", "de", None]), text()) for _ in range(400)]
    docs = frame(spark, rows).repartition(7)
    found = collocations(docs, best=70, least=8).collect()
    assert len(found) > 100 and {tuple(r) for r in found} == expected(rows, 8, 70)


def test_phrases_of_a_text_that_stands_in_one_shard(spark):
    rows = [("en", "a b c d. a b c. b c d. a b. " * 40)]
    for partition in range(4):  # the first row of each partition goes to another shard
        docs = frame(spark, rows).rdd.map(tuple).map(lambda row: (partition, row)).partitionBy(4, int).values()
        found = collocations(spark.createDataFrame(docs, frame(spark, rows).schema)).collect()
        assert sorted(tuple(r) for r in found) == sorted(expected(rows, 30, 2000))


def test_counts_of_many_phrases_travel_in_few_rows(spark):
    rng = random.Random(4)
    rows = [("en", " ".join(f"w{rng.randrange(300)}" for _ in range(20_000)))] * 2
    docs = frame(spark, rows).coalesce(1)
    before = len(made())
    collocations(docs, least=2)
    counts = [spark.read.parquet(t) for t in made()[before:] if "/counts-" in t]
    assert len(counts) == 1 and 0 < counts[0].where("step < 4").count() <= 4 * 256  # not one for each of 18,000 pairs


def test_summed_counts():
    ids, counts = summed(np.array([7, 2, 7, 9, 2, 2], np.uint64), np.array([1, 5, 3, 1, 1, 2]))
    assert ids.tolist() == [2, 7, 9] and counts.tolist() == [8, 4, 1]


def test_nothing_frequent(spark):
    assert collocations(frame(spark, ODD[:5])).count() == 0
    assert collocations(frame(spark, ODD).limit(0)).count() == 0


def test_first_scan_is_not_dated_back_by_a_shared_place():
    ids = np.full(4, 0x9E3779B97F4A7C15, np.uint64)  # one word four times
    keys, shift = Phrases(ids, np.zeros(1 << 16, np.uint8), 4).keys, np.uint64(48)
    since = np.full(1 << 16, 255, np.uint8)
    since[ids[0] >> shift] = 0
    since[keys[3][0] >> shift] = 1  # by another phrase
    assert Phrases(ids, since, 4).first[4].tolist() == [255]
    since[keys[2][0] >> shift] = 4
    assert Phrases(ids, since, 4).first[4].tolist() == [4]


def test_steps_of_a_scratch_table_are_read_by_one_scan(spark):
    table = scratch_path(spark, "steps")
    for step in range(3):
        rows = added(spark.range(step).selectExpr("id AS key", "2 AS size"), table, step, "size")
    assert sorted(map(tuple, rows.select("step", "key", "size").collect())) == [(1, 0, 2), (2, 0, 2), (2, 1, 2)]
    assert rows._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
