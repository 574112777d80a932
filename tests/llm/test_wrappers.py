"""Wrappers of made-up pages, and their alignment against a search over all ways to read a page."""

import random

from payvista.llm.html_text import parse, parts
from payvista.llm.wrappers import TEXT, Part, dump, expression, infer, load, template_texts


def wrapper(*pages):
    return infer([parts(parse(page)) for page in pages])


def test_mismatches_become_slots_repeated_groups_and_optional_parts():
    assert expression(wrapper("<h1>A</h1><p>Same</p>", "<h1>B</h1><p>Same</p>")) == "<h1 >#</><p >Same</>"
    assert expression(wrapper("<p>A<p>B<div>End</div>", "<p>C<p>D<p>E<p>F<div>End</div>")) == "(<p >#</>)+<div >End</>"
    assert expression(wrapper("<h2>A</h2><p>B</p>", "<h2>C</h2><p>D</p><h2>E</h2><p>F</p>")) == "(<h2 ><p >)+".replace(" >", " >#</>")
    assert expression(wrapper("<h1>A</h1><div>End</div>", "<h1>B</h1><table></table><div>End</div>")) == \
        "<h1 >#</>(<table ></>)?<div >End</>"
    assert wrapper("<p>A</p>", "<p>A</p>") == []


def test_stored_wrappers_are_read_back():
    found = wrapper("<div class=a><p>A<p>B</div>End", "<div class=a><p>C</div>End", "<ul><li>x</ul>End")
    assert load(dump(found)) == found


def accepts(expected, page):
    """Whether some way of repeating and leaving out parts gives the page; tries all of them."""
    if not expected:
        return not page
    first, rest = expected[0], expected[1:]
    if first.optional and accepts(rest, page):
        return True
    if not first.token:
        size = len(first.inside)
        return any(all(accepts([p], [q]) for p, q in zip(first.inside * (n // size), page[:n])) and accepts(rest, page[n:])
                   for n in range(size, len(page) + 1, size))
    return bool(page) and first.token == page[0].token and (
        first.text in (None, page[0].text) if first.token == TEXT else accepts(first.inside, page[0].inside)) and accepts(rest, page[1:])


def test_template_texts_stand_on_every_page():
    """Pages of random parts around fixed ones: only what all pages have is the template's."""
    draw = random.Random(3)
    for _ in range(300):
        def page():
            body = "".join(f"<{t}>{draw.randrange(10**9)}</{t}>" for t in draw.choices(["p", "h2", "ul"], k=draw.randrange(5)))
            return f"<div class=top>Menu</div><section>{body}</section><div class=end>Imprint {draw.randrange(10**9)}</div>"
        pages = [page() for _ in range(4)]
        found = wrapper(*pages)
        for html in pages:
            assert [t.text for t in template_texts(found, parts(parse(html)))] == ["Menu"]


def test_wrapper_of_repeated_rows_reads_all_its_pages():
    draw = random.Random(5)
    for _ in range(200):
        pages = ["<h1>T</h1>" + "".join(f"<li>{draw.randrange(3)}</li>" for _ in range(draw.randrange(1, 6))) + "<p>End</p>"
                 for _ in range(4)]
        found = wrapper(*pages) or parts(parse(pages[0]))
        assert all(accepts(found, parts(parse(page))) for page in pages)


def test_page_that_does_not_fit_keeps_its_texts():
    found = wrapper("<div>Menu</div><p>A</p>", "<div>Menu</div><p>B</p>")
    assert list(template_texts(found, [Part("table ", inside=[Part(TEXT, "Menu")])])) == []
