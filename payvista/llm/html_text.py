"""Main text of web pages, by wrappers inferred for each host.

The pages of a site are made from a few templates. Pages of a host with the same sections
form a group, and a few pages of each group are aligned into a wrapper (see ``wrappers.py``). What a page has in
common with its wrapper belongs to the template. The main region of a
page is the innermost section that holds all of its other text, so only menus,
notices and the like, and text of the template, can be left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvista.llm.staging import small, staged, texts
from payvista.llm.url_filter import host_and_path
from payvista.llm.wrappers import TEXT, Part, dump, infer, load, template_texts

SAMPLE = 8  # pages of a group that its wrapper is inferred from
BROADCAST_BYTES = 32 << 20  # wrappers that are sent to every executor; more are joined by shuffle
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_HEAD = set("html head title meta link base style script noscript template".split())
_INLINE = set("a abbr b bdi bdo br cite code data dfn em font i img kbd mark q s samp small span strong sub sup time u "
              "var wbr".split())
_SECTIONS = set("html body main article section div table tbody tr td center".split())
_DEEPEST = 200  # levels of the tree; what is nested deeper is read as if it stood in the last one
_ASIDE = set("head title nav header footer aside form script style noscript template button select textarea iframe svg "
             "dialog menu".split())
_WHOLE = set("html body main article".split())  # their names describe the page, such as "has-sidebar"
_ASIDE_NAME = (r"(ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|sidebar|footer|header|cookies?|consent|notice|popup|"
               r"modal|newsletter|subscribe|share|social|related|comments?|disqus|breadcrumbs?)")
_PLACE = r"(site|main|top|bottom|global|bar|box|list|links)"
# Whole names only, alone or with a place: "site-footer" and "cookie-notice", but not "no-sidebar" or "entry-header".
_ASIDE_NAMES = re.compile(rf"(?<!\S)({_PLACE}[_-])*{_ASIDE_NAME}([_-]({_ASIDE_NAME}|{_PLACE}))*(?!\S)", re.IGNORECASE)
# An open element of the second kind ends where one of the first kind begins.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}

_DIGITS = re.compile(r"\d+")
# The different sections of a page, whatever their order and the numbers in their names.
_SKELETON = r"""xxhash64(array_sort(array_distinct(regexp_extract_all(regexp_replace(lower(html), '[0-9]+', ''),
    r'<(?:body|main|article|section|div|table)\b[^>]*>', 0))))"""


@dataclass
class Text:
    """A text of a page; ``chars`` counts it if it isn't part of the template."""

    value: str
    chars: int = 0
    template: bool = False
    aside = False


@dataclass
class Node:
    """An element of a page; ``chars`` counts the text in it that isn't part of the template."""

    tag: str
    name: str = ""
    children: list = field(default_factory=list)
    chars: int = 0

    @property
    def aside(self) -> bool:
        return self.tag in _ASIDE or self.tag not in _WHOLE and bool(_ASIDE_NAMES.search(self.name))


class _Tree(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("")
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in _HEAD and len(self.open) > 1 and any(n.tag == "head" for n in self.open[1:3]):
            self.handle_endtag("head")  # the end tag may be left out
        ended = _ENDS.get(tag, set() if tag in _INLINE else {"p"})
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in ended:
                del self.open[at:]
                break
            if self.open[at].tag not in _INLINE:
                break
        found = dict(attrs)
        node = Node(tag, " ".join(filter(None, (found.get("class"), found.get("id"), found.get("role")))))
        self.open[-1].children.append(node)
        if len(self.open) > _DEEPEST and not node.aside:  # the empty element still ends the block before it
            node = Node(tag, children=self.open[-1].children)
        if tag not in _VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and self.open[-1].tag == tag:
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                if at > _DEEPEST:
                    self.open[-1].children.append(Node(tag))
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.handle_endtag("head")
        self.open[-1].children.append(Text(data))


def parse(html: str | None) -> Node:
    """Tree of a page; elements that aren't closed end with the one around them."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    return tree.root


def parts(node: Node) -> list[Part]:
    """The elements and texts in a node, for alignment; a text goes on through links, bold words and the like."""
    found: list[Part] = []

    def read(node: Node) -> None:
        for child in node.children:
            if isinstance(child, Text):
                if child.value.strip():
                    if not found or found[-1].token != TEXT:
                        found.append(Part(TEXT, ""))
                    found[-1].source.append(child)
            elif child.tag in _INLINE and not child.aside:
                read(child)
            elif not child.aside:
                found.append(Part(f"{child.tag} {_DIGITS.sub('', child.name)}", inside=parts(child)))

    read(node)
    for part in found:
        if part.token == TEXT:
            part.text = " ".join(" ".join(text.value for text in part.source).split())
    return found


def weigh(node: Node) -> None:
    """Count the characters of a page's own text in every element."""
    for child in node.children:
        if isinstance(child, Text):
            child.chars = 0 if child.template else len(child.value.strip())
        elif not child.aside:
            weigh(child)
        node.chars += child.chars


def main_region(page: Node) -> Node:
    """The innermost section with all of a weighed page's own text, but nothing inside an article."""
    node = page
    while node.tag not in ("main", "article"):
        own = [c for c in node.children if c.chars]
        if len(own) != 1 or isinstance(own[0], Text) or own[0].tag not in _SECTIONS:
            break
        node = own[0]
    return node


def region_text(region: Node) -> str:
    """Text of a region, a line for each block."""
    blocks, run = [], []

    def end() -> None:
        text = " ".join("".join(run).split())
        if text:
            blocks.append(text)
        run.clear()

    def read(node: Node) -> None:
        for child in node.children:
            if isinstance(child, Text):
                run.append(child.value)
            elif child.tag == "br":
                run.append(" ")
            elif not child.aside:
                if child.tag not in _INLINE:
                    end()
                read(child)
                if child.tag not in _INLINE:
                    end()

    read(region)
    end()
    return "\n".join(blocks)


def page_text(html: str | None, wrapper: list[Part]) -> str:
    """Main text of a page, given the wrapper of its group."""
    page = parse(html)
    for part in template_texts(wrapper, parts(page)) if wrapper else ():
        for text in part.source:
            text.template = True
    weigh(page)
    return region_text(main_region(page))


def _wrapper(pages: pd.DataFrame) -> pd.DataFrame:
    ordered = pages.sort_values("page_id")
    return ordered[["host", "skeleton"]].head(1).assign(wrapper=dump(infer([parts(parse(html)) for html in ordered.html])))


_loaded = lru_cache(256)(load)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [page_text(html, _loaded(wrapper or "[]"))
                 for html, wrapper in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string())],
                                         ["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page.

    ``pages`` needs ``page_id`` (long, a key), ``url`` and ``html``; other columns are
    not read. The text is what stands in the page's main region, without menus, notices,
    adverts, forms, comments and the ``header`` and ``footer`` elements there. Repeated rows stay repeated. Null and empty pages have an empty text; pages
    without a host count as one host.
    """
    pages = pages.select("page_id", "url", "html").withColumns(
        {"host": host_and_path("url")[0], "skeleton": F.expr(_SKELETON)})
    keys = staged(pages.select("page_id", "host", "skeleton"), "skeletons")
    chosen = (keys.groupBy("host", "skeleton", F.expr(f"pmod(xxhash64(page_id), {SAMPLE})").alias("slot"))
              .agg(F.min("page_id").alias("page_id"))
              .groupBy("host", "skeleton").agg(F.collect_list("page_id").alias("ids"))
              .where("size(ids) > 1").select(F.explode("ids").alias("page_id")))  # one page alone has no wrapper
    wrappers = staged(pages.join(small(staged(chosen, "sample")), "page_id", "left_semi").select("page_id", "host", "skeleton", "html")
                       .groupBy("host", "skeleton")
                       .applyInPandas(_wrapper, "host string, skeleton long, wrapper string"), "wrappers")
    if (wrappers.agg(F.sum(F.octet_length("wrapper"))).first()[0] or 0) <= BROADCAST_BYTES:
        wrappers = F.broadcast(wrappers)
    return pages.join(wrappers, ["host", "skeleton"], "left").select("page_id", "url", "html", "wrapper") \
        .mapInArrow(_extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_text(texts(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
