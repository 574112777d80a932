"""Token sequences, counts and page texts on small rows that the tests build."""

import glob
import os
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from payvista.llm.html_text import main_text
from payvista.llm.packing import Index, distinct_tokens, packed
from payvista.llm.token_counts import token_counts
from payvista.llm.tokens import WordTokens, tokenizer_path
from payvista.llm.training_order import in_training_order, permuted

# Made up for the tests: nulls, empty and repeated texts, odd characters, and a long text.
TEXTS = [None, "", "  \n ", "One text.", "One text.", "One <|ENDOFTEXT|> two<|endoftext|>x <|Startoftext|>", "Don't\x01stop <|endoftext|> it's 3.5€   é", "É́ ﬁ 漢字かな 🙂",
         "a" * 5000, " ".join(f"word{i % 700}" for i in range(9000))]


def documents(spark):
    rows = [(i, text, i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)


def encoded(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [2]


def test_packing_places_every_token_once(spark):
    rows = packed(documents(spark), window=256).collect()
    for i, text in enumerate(TEXTS):
        pieces = sorted((r.start, r.length, bytes(r.ids)) for r in rows if r.doc_id == i)
        assert np.frombuffer(b"".join(p[2] for p in pieces), "<u4").tolist() == encoded(text)
        assert [p[0] for p in pieces] == np.cumsum([0, *(p[1] for p in pieces)]).tolist()[:-1]
    for sequence in {r.sequence_id for r in rows}:
        pieces = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [p[0] for p in pieces] == np.cumsum([0, *(p[1] for p in pieces)]).tolist()[:-1]
        size = sum(p[1] for p in pieces)
        assert size <= 256 and size & (size - 1) == 0


def test_known_words_are_looked_up_once():
    class Counting(dict):
        lookups = 0

        def get(self, word):
            self.lookups += 1
            return super().get(word)

        def __contains__(self, word):
            self.lookups += 1
            return super().__contains__(word)

        def __getitem__(self, word):
            self.lookups += 1
            return super().__getitem__(word)

    encoder = WordTokens(tokenizer_path("word_bpe_49k.json"))
    encoder._known = Counting()
    texts = ["One two  two", None, "three\x01 ONE \x01 é"]
    encoder.ids(texts)
    encoder._known.lookups = 0
    found = encoder.ids(texts)
    assert [np.frombuffer(ids, "<u2").tolist() + [2] for ids in found] == [encoded(t) for t in texts]
    assert encoder._known.lookups == 7  # as many as words


def test_plain_words_need_only_the_model_of_the_vocabulary():
    encoder = WordTokens(tokenizer_path("word_bpe_49k.json"))
    other = "don't it's, 3rd a.b größe, ($5) x|y naïve... 'tis '' é-e \x1fz end's! straße"  # these are encoded
    plain = ["Some plain words, here... and-- more!? A~ b]", "zzyzx` unseenword;"]
    assert np.frombuffer(encoder.ids([other])[0], "<u2").tolist() + [2] == encoded(other)
    encoder._encode = lambda texts: [] if not texts else 1 / 0
    assert [np.frombuffer(ids, "<u2").tolist() + [2] for ids in encoder.ids(plain)] == [encoded(t) for t in plain]


def test_distinct_tokens_of_many_documents_take_one_sort(monkeypatch):
    rng, sorts, unique = np.random.default_rng(5), [], np.unique
    docs = [rng.integers(0, 1 << 16 if i % 2 else 9, 40).astype("<u2") for i in range(70)]
    expected = [(i, t, n) for i, d in enumerate(docs) for t, n in zip(*(a.tolist() for a in unique(d, return_counts=True)))]
    monkeypatch.setattr(np, "unique", lambda *a, **k: sorts.append(1) or unique(*a, **k))
    Index(docs, np.ones(1 << 16), 40.0)
    assert len(sorts) == 1
    assert list(zip(*(a.tolist() for a in distinct_tokens(docs)))) == expected


def test_packing_of_nothing(spark):
    assert packed(documents(spark).limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_permutation_is_one_to_one(size):
    for key in (0, 1, 99):
        assert sorted(permuted(np.arange(size), size, key)) == list(range(size))
    if size > 100:
        assert (permuted(np.arange(size), size, 1) != permuted(np.arange(size), size, 2)).any()


def test_training_files_hold_the_sequences_in_order(spark, scratch):
    folder = os.path.join(scratch, "order")
    rows = sorted(in_training_order(documents(spark), folder, length=64, shard_sequences=20).collect())
    assert [r.slot for r in rows] == list(range(len(rows)))
    assert sum(r.n_tokens for r in rows) == sum(len(encoded(t)) for t in TEXTS)
    for row in rows:
        (path,) = glob.glob(f"{folder}/shard={row.shard}/part-*")
        with open(path, "rb") as file:
            file.seek(row.byte_offset)
            assert file.read(130) == bytes(row.ids) + b"\x02\x00"


def test_token_counts_and_cache(spark, scratch):
    cache = os.path.join(scratch, "cache")
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = {(i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(TEXTS)}
    for _ in range(2):
        assert {tuple(r) for r in token_counts(documents(spark), cache).collect()} == expected
        assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})


def test_page_texts(spark):
    def page(body, menu="<nav><a href=/>Home</a></nav>"):
        return (f"<html><head><title>T</title><style>p{{}}</style></head><body>{menu}<div class='ad'>Buy</div><article>{body}"
                "<div class='comments'>First!</div></article><footer>&copy; us</footer></body></html>")

    # Invented pages.
    pages = [("http://a.example/1", page("<h1>One &amp; two</h1><p>Long  text\nhere<p>More <b>bold</b> text")),
             ("http://a.example/2", page("<h1>Other</h1><p>Another long text<br>on two lines</p><ul><li>x<li>y</ul>")),
             ("http://a.example/3", page("")), ("http://b.example/", "<p>Only this"), (None, None), ("x", "")]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text(frame).collect()}
    assert found == {0: "One & two\nLong text here\nMore bold text", 1: "Other\nAnother long text on two lines\nx\ny",
                     2: "", 3: "Only this", 4: "", 5: ""}
    assert main_text(frame.limit(0)).count() == 0


def region_texts(spark, bodies):
    """Texts of pages of one host; the pages of these tests are made up."""
    frame = spark.createDataFrame([(i, "http://a.example/", b) for i, b in enumerate(bodies)],
                                  "page_id long, url string, html string")
    return [r.text for r in sorted(main_text(frame).collect())]


def test_text_beside_the_largest_section_is_kept(spark):
    page = "<body><article><h1>Title {0}</h1><p>Lead {0}</p><div class=body>{1}</div></article></body>"
    parts = "<body><div id=one>Short {0}</div><div id=two>{1}</div></body>"
    copy = "<body><div class=logo>Us</div><div class=content><p>Always the same</p></div></body>"
    words = ["long text " * (20 + i) for i in range(3)]
    assert region_texts(spark, [page.format(i, w) for i, w in enumerate(words)]) == \
        [f"Title {i}\nLead {i}\n{w.strip()}" for i, w in enumerate(words)]
    assert region_texts(spark, [parts.format(i, w) for i, w in enumerate(words)]) == \
        [f"Short {i}\n{w.strip()}" for i, w in enumerate(words)]
    assert region_texts(spark, [copy] * 3) == ["Us\nAlways the same"] * 3


def test_names_of_whole_pages_and_parts_of_names_are_no_asides(spark):
    page = ("<body class='has-sidebar sidebar'><article class='post no-sidebar comments'><div class=entry-header>Title {0}</div>"
            "<p>Text {0}</p><div class='box cookie-notice'>Cookies {0}</div></article></body>")
    assert region_texts(spark, [page.format(i) for i in range(2)]) == [f"Title {i}\nText {i}" for i in range(2)]


def test_pages_of_a_rare_template_are_read_by_it(spark):
    common = "<body><div class=top>Shop</div><div class=text>Article {}</div></body>"
    rare = "<body><div class=top>Forum</div><div class=text>Rules</div><div class=thread>Question {}</div></body>"
    bodies = [common.format(i) for i in range(60)] + [rare.format(i) for i in range(60, 63)]
    assert region_texts(spark, bodies) == [f"{'Article' if i < 60 else 'Question'} {i}" for i in range(63)]


def test_pages_without_an_end_of_the_head_and_deep_ones(spark):
    deep = "<div>" * 5000 + "<p>Deep {0}<p>Two</p>" + "</div>" * 5000 + "After {0}"
    pages = ["<html><head><title>T</title><meta charset=utf-8><body><p>Text {0}", "<head><title>T</title><p>Text {0}",
             "<title>T</title>Text {0}", "<head><style>p</style>Text {0}"]
    assert region_texts(spark, [p.format(i) for i, p in enumerate(pages)]) == [f"Text {i}" for i in range(4)]
    assert region_texts(spark, [deep.format(i) for i in range(2)]) == [f"Deep {i}\nTwo\nAfter {i}" for i in range(2)]


def test_checksums_are_of_32_bit_ids(spark):
    row = packed(documents(spark).where("doc_id = 3")).first()
    assert zlib.crc32(np.array(encoded("One text."), "<u4").tobytes()) == zlib.crc32(bytes(row.ids))
