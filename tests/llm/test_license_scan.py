"""Licence labels and places, against a plain search, on texts that the tests make up."""

import random
import re

from payvista.llm.license_scan import NAMES, NOTICES, scan

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PARTS = [*NAMES, *(notice for _, _, notice in NOTICES), "GNU General", "public license", "by", "cc", "the", "MIT\tLicense",
         "Apache-License", "K", "İ", "é", "x1"]
ODD = [None, "", " .,\n", "MIT License", "mit license " * 20_000, "The mit. LICENSE, cc/by cc by", "word"]


def frame(spark, texts):
    # the extra columns have names that the operator uses itself
    return spark.createDataFrame([(i, t, "gpl", 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, labels string, places int").repartition(3)


def test_key_phrases_equal_a_plain_search(spark):
    rng = random.Random(5)
    texts = ODD + [" ".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 40))) for _ in range(200)]
    rows = {r.doc_id: r for r in scan(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        ascii_lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        found = WORD.findall(ascii_lower)
        expected = []
        for number, phrase in enumerate([*NAMES, *(key for _, key, _ in NOTICES)]):
            ws = phrase.split()
            expected += [(number, at) for at in range(len(found)) if found[at:at + len(ws)] == ws]
        assert sorted((p.phrase, p.start) for p in rows[i].places) == sorted(expected), text
        names = {list(NAMES.values())[n] for n, _ in expected if n < len(NAMES)}
        assert rows[i].n_words == len(found) and rows[i].names == sorted(names) and names <= set(rows[i].labels)
        assert (rows[i].score > 0) == bool(expected) and 0 <= rows[i].score <= 1


def test_notices_need_their_other_words(spark):
    notice = dict((label, text) for label, _, text in NOTICES)["bsd"]
    changed = notice.replace("with or without", "with, and/or without")
    texts = [notice, changed, "We ship source and binary forms of it."]
    assert [r.labels for r in sorted(scan(frame(spark, texts)).collect())] == [["bsd"], ["bsd"], []]


def test_empty_table(spark):
    assert scan(frame(spark, ODD).limit(0)).count() == 0


def test_no_python_on_the_path(spark):
    plan = scan(frame(spark, ODD))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
