"""Duplicates, repeats, benchmark items, toxicity, quality and URL rules on small rows that the tests build."""

import random

import numpy as np
import pytest

import corpus_pipeline
from payvista.llm.decontamination import contaminated, without_benchmark
from payvista.llm.links import components
from payvista.llm.near_duplicates import near_duplicates
from payvista.llm.quality import quality
from payvista.llm.repeated_passages import repeated_spans, without_repeats
from payvista.llm.toxicity import BUCKETS, _sample, features, fit, toxicity
from payvista.llm.url_filter import example_urls, filter_urls, train
from payvista.llm.words import shingles, words

ODD = [None, "", " \n\t ", "word", "word", "Word word", "a " * 3000, "x" * 400_000]


def prose(seed, n):
    """Made-up text of ``n`` words."""
    rng = random.Random(seed)
    return [f"{rng.choice('bcdfglmnprst')}{rng.choice('aeiou')}{rng.randrange(400)}" for _ in range(n)]


def frame(spark, texts):
    # the extra columns have names that the operators use themselves
    return spark.createDataFrame([(i, t, "key", 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, component_id string, start int").repartition(3)


def edited(ws, seed, changes):
    rng, out = random.Random(seed), list(ws)
    for _ in range(changes):
        out[rng.randrange(len(out))] = "changed"
    return out


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, size):
    bases = [prose(i, 60 + 20 * i) for i in range(8)]
    texts = ODD + [" ".join(edited(b, i, i % 5)) for b in bases for i in range(9)]
    sets = []
    for text in texts:
        ws = (text or "").lower().split()
        sets.append({tuple(ws[i:i + size]) for i in range(max(1, len(ws) - size + 1))} if ws else set())
    group = list(range(len(texts)))
    for _ in texts:  # the smallest id reaches everything in at most so many steps
        for i, a in enumerate(sets):
            for j in range(i):
                b = sets[j]
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    rows = sorted(near_duplicates(frame(spark, texts), size).collect())
    assert [(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows] == \
        [(i, len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]
    assert near_duplicates(frame(spark, texts).limit(0)).count() == 0


def test_texts_from_one_template_equal_all_pairs(spark):
    """Most pairs of these texts miss the similarity narrowly, so they fill buckets without being linked."""
    rng, texts = random.Random(3), []
    for i in range(150):
        own = prose(1000 + i // 2, 12) if rng.random() < 0.7 else prose(1000 + i, 12)
        texts.append(" ".join(prose(9, 60) + edited(own, i, i % 3)))
    sets = [set(shingles(words(t.lower().encode())[0], 2).tolist()) for t in texts]
    first = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((first[a], first[b]))
                first = [low if f == high else f for f in first]
    assert 50 < len(set(first)) < 150
    found = {r.doc_id: r.component_id for r in near_duplicates(frame(spark, texts), 2).collect()}
    assert [found[i] for i in range(len(texts))] == first


def test_components_of_a_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(20)] + [(100 + i, 100) for i in range(1, 9)] + [(7, 7), (3, 2)]
    found = {tuple(r) for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {(i, 0) for i in range(21)} | {(100 + i, 100) for i in range(9)}


def test_word_hashes_follow_the_words():
    text = "one two  three\none two\x0bthree é " + "long" * 100_000 + " one"
    hashes, first, end = words(text.encode())
    assert [text.encode()[a:b].decode() for a, b in zip(first, end)] == text.split()
    assert len(set(hashes)) == len(set(text.split()))
    assert len(np.unique(shingles(hashes, 3))) == len(hashes) - 3  # the first three words come twice


def test_repeats_stand_once(spark):
    passage = " ".join(prose(99, 70))
    texts = ODD[:6] + [f"{' '.join(prose(i, 50))} {passage} {' '.join(prose(i + 50, 50))}" for i in range(6)]
    docs = frame(spark, [*texts, texts[6]])
    spans = repeated_spans(docs).collect()
    assert {r.doc_id for r in spans} == set(range(7, 13))
    assert {r.first_doc_id for r in spans} == {6}
    kept = {r.doc_id: r.text for r in without_repeats(docs).collect()}
    assert [kept[i] for i in range(7)] == texts[:7]
    middle = " ".join(passage.split()[20:50])
    assert not any(middle in kept[i] for i in range(7, 13)) and kept[12] == ""
    assert all(" ".join(prose(i, 40)) in kept[i + 6] for i in range(1, 6))
    assert without_repeats(docs.limit(0)).count() == 0


def test_repeats_of_just_over_fifty_words_are_found(spark):
    passages = [prose(10_000 + i, 51) for i in range(1500)]
    texts = [" ".join(w for i, p in enumerate(passages) for w in p + prose(seed + i, 30)) for seed in (20_000, 30_000)]
    found = {r.start // 81 for r in repeated_spans(frame(spark, texts)).collect()}
    assert found == set(range(1500))


def test_benchmark_items_are_found(spark):
    items = [" ".join(prose(200 + i, 30 + i)) for i in range(12)]
    texts = ODD[:7] + [" ".join(prose(i, 80)) for i in range(4)]
    texts += [f"{' '.join(prose(i, 33))}\n{item.upper()} {' '.join(prose(i, 9))}" for i, item in enumerate(items)]
    changed = items[0].split()
    changed[1] = "other"
    texts.append(" ".join(changed))
    bench = spark.createDataFrame([*enumerate(items), (50, None), (51, ""), (52, items[0])], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(frame(spark, texts), bench).collect()}
    assert found == {(11 + i, i) for i in range(12)} | {(11, 52), (23, 0), (23, 52)}
    assert {r.doc_id for r in without_benchmark(frame(spark, texts), bench).collect()} == set(range(11))
    assert without_benchmark(frame(spark, texts), bench.limit(0)).count() == len(texts)


def test_near_copies_of_items_at_the_limit_are_found(spark):
    items = [prose(400 + i, 23 + i) for i in range(40)]
    texts = []
    for i in range(1200):
        item = items[i % 40]
        changes = (len(item) - 4) // 9  # so many other words at the end leave a similarity of 0.8 or more
        texts.append(" ".join(item[:-changes] + prose(5000 + i, changes)))
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(frame(spark, texts), bench).collect()}
    assert found == {(i, i % 40) for i in range(1200)}


def test_toxicity_is_learnt_from_positives_and_unlabelled_text(spark):
    # "vile" stands for the words that mark toxic text
    texts = [" ".join(prose(i, 60) + ["vile", "viler"] * (i % 5 == 0)) for i in range(600)]
    found = [features(t) for t in texts]
    weights = fit(found[:400:10], found[:400], 0.2)  # half of the toxic texts are confirmed
    rows = toxicity(frame(spark, texts[400:] + ODD), weights).collect()
    assert all(r.predicted == (r.doc_id % 5 == 0) for r in rows if r.doc_id < 200)
    assert all(r.predicted == 0 and 0 <= r.score <= 1 for r in rows if r.doc_id >= 200)
    assert fit([], found, 0.1)[BUCKETS] < -10


def test_quality_measures(spark):
    text = "Of the a b.\nOf the a b.\n\n \nCosts $5 | 6 & more*\nü"
    clean = [" ".join(w for pair in zip(prose(i, 200), ["the", "of", "and", "to"] * 50) for w in pair) for i in range(20)]
    junk = "".join(f"{w}$$$ " for w in prose(3, 200))
    docs = spark.createDataFrame([(i, t, "en" if i % 9 else None) for i, t in enumerate([text, *ODD, *clean, junk])],
                                 "doc_id long, text string, lang string")
    rows = sorted(quality(docs).collect())
    first = rows[0]
    assert (first.n_words, first.word_chars, first.n_symbols, first.n_dup_lines, first.n_repeat_words) == \
        (15, 32, 4, 1, 8)
    assert [r.base_failed for r in rows[:9]] == [True] * 9 and len(rows) == 30
    assert all(r.kept for r in rows[9:29] if r.doc_id % 9) and not rows[29].kept


def test_quality_reference_is_not_moved_by_junk_or_rare_scripts(spark):
    def lines(seed, n, letters="etaoinshr", others=("the", "of", "and", "to")):
        rng = random.Random(seed)
        return " ".join(rng.choice(others) if i % 4 == 0 else "".join(rng.choices(letters, k=5)) for i in range(n))

    # made-up texts: clean ones of two sources, and number tables, a third of the rows but most of the characters
    rows = [(lines(i, 200), "en", f"s{i % 2}") for i in range(40)]
    rows += [(" ".join(str(random.Random(i * 5000 + k).randrange(10**6)) for k in range(2000)), "en", "tables") for i in range(20)]
    rows += [(lines(i, 200), None, "s0") for i in range(30)] + [(lines(i, 200, "абвгдежз", ("и", "не")), None, "s0") for i in range(3)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string")
    for given in (docs, docs.drop("source")):
        assert [r.doc_id for r in sorted(quality(given).collect()) if not r.kept] == list(range(40, 60))


def test_url_rules_and_classifier(spark):
    urls = ["https://WWW.Example.ORG/es/1", "http://example.org/en/12?x#y", "http://a.org", "http://a.org/", "x://b.com/de/",
            "notexample.org/es/", None, "", "://", "https://win-casino.example.net/slots", "https://botany.example.net/en/ferns"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    rows = sorted(filter_urls(pages, train(example_urls(spark))).collect())
    assert [(r.host, r.path, r.rule) for r in rows] == [
        ("www.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"), ("a.org", "", None),
        ("a.org", "/", "org/"), ("b.com", "/de/", "com/de/"), ("", "", None), ("", "", None), ("", "", None), ("", "", None),
        ("win-casino.example.net", "/slots", None), ("botany.example.net", "/en/ferns", None)]
    assert [rows[i].verdict for i in (0, 1, 3, 4, 9, 10)] == ["block", "block", "allow", "block", "block", "allow"]


def test_repeats_of_few_words_are_found(spark):
    texts = [" ".join(prose(1, 40) + ["and"] * 60 + prose(2, 40)), " ".join(prose(3, 30) + ["and"] * 55),
             " ".join(prose(4, 31) + ["x", "y"] * 40), " ".join(["y", "x"] * 30 + prose(5, 30))]
    found = {r.doc_id: r.end - r.start for r in repeated_spans(frame(spark, texts)).collect() if r.doc_id in (1, 3)}
    assert found[1] >= 50 and found[3] >= 50


def test_items_under_five_words_are_found(spark):
    texts = ["Some text that holds a Short  item here", "short item", "an item that is short", None, "a b c d e one f"]
    items = spark.createDataFrame([(1, "short item"), (2, "one"), (3, ""), (4, "text that holds a")], "item_id int, text string")
    found = {(r.doc_id, r.item_id, r.start) for r in contaminated(frame(spark, texts), items).collect()}
    assert found == {(0, 1, 5), (1, 1, 0), (4, 2, 5), (0, 4, 1)}


def test_large_ids_are_linked(spark):
    ids = [2**62 + i for i in range(5)]
    links = spark.createDataFrame([(ids[i], ids[i + 1]) for i in range(4)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, ids[0]) for i in ids}


def test_a_tiny_share_still_gives_a_sample(spark):
    many = spark.range(200_000).selectExpr("id AS doc_id", "'some text' AS text")
    assert 0 < len(_sample(many, 40)) <= 80
    assert len(_sample(many.limit(30), 40)) == 30


def test_pipeline_on_odd_rows(spark, scratch):
    """Every stage keeps the columns of the documents, whatever they are called."""
    texts = ODD + [" ".join(prose(i, 80)) for i in range(12)] * 2
    docs = spark.createDataFrame([(i, t, "mine", 5, None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, score string, predicted int, lang string")
    for table, schema in (("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([(1, None, 0) if table == "labels" else (1, "no such item")], schema).write.parquet(f"{scratch}/{table}.parquet")
    for rows in (docs, docs.limit(0)):
        kept = rows
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, kept, scratch).write.mode("overwrite").parquet(f"{scratch}/stage-{number}")
            after = spark.read.parquet(f"{scratch}/stage-{number}")
            assert number == 4 or after.columns == docs.columns
            assert number == 4 or after.where("score <> 'mine' OR predicted <> 5").count() == 0
            kept = after
        assert (kept.count() > 0) == (rows is docs)
