"""Wrappers: expressions that describe all pages made from one template.

A page is a stream of elements and texts. The first page is the first wrapper; every further page is
aligned with it, and each mismatch makes the wrapper more general. Texts that differ become slots.
What only one side has is a repeated group if it goes on with what stands before it, such as more paragraphs,
and else an optional part. So a wrapper is a regular expression without alternatives. Texts that are
left in it stand at the same place on all pages.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import cycle

TEXT = "#"


@dataclass
class Part:
    """An element with what is ``inside``, a text (None: a slot), or a repeated group, which has no token."""

    token: str
    text: str | None = None
    inside: list[Part] = field(default_factory=list)
    optional: bool = False
    source: list = field(default_factory=list, compare=False)  # where a page's text comes from

    @property
    def starts(self) -> str:
        return self.token or self.inside[0].token

    def fits(self, page: list[Part], at: int) -> int:
        """How many parts of ``page`` from ``at`` on this one stands for."""
        if self.token:
            return int(at < len(page) and page[at].token == self.token)
        unit, end = _tokens(self.inside), at
        while _tokens(page[end:end + len(unit)]) == unit:
            end += len(unit)
        return end - at

    def pairs(self, found: list[Part]) -> Iterator[tuple[Part, Part]]:
        return zip([self] if self.token else cycle(self.inside), found)

    def widen(self, found: list[Part]) -> None:
        """Make this part fit ``found`` as well."""
        for own, other in self.pairs(found):
            if own.text != other.text:
                own.text = None
            own.inside = aligned(own.inside, other.inside) if own.token != TEXT else []

    def leave_open(self) -> None:
        """Turn all texts in this part into slots: not every page has them."""
        self.text = None
        for part in self.inside:
            part.leave_open()


def _tokens(parts: list[Part]) -> list[str]:
    return [p.token for p in parts]


def _steps(wrapper: list[Part], page: list[Part]) -> Iterator[tuple[Part | None, list[Part]]]:
    """Parts of the wrapper with those of the page that they stand for; either may be missing."""
    places: tuple[dict[str, list[int]], dict[str, list[int]]] = ({}, {})
    for parts, known in zip((wrapper, page), places):
        for at, part in enumerate(parts):
            known.setdefault(part.starts, []).append(at)

    def skipped(side: int, token: str, at: int) -> float:
        """Parts between ``at`` and the next one that starts with ``token``."""
        known = places[side].get(token, [])
        after = bisect_right(known, at)
        return known[after] - at if after < len(known) else float("inf")

    i = j = 0
    while i < len(wrapper) and j < len(page):
        fits = wrapper[i].fits(page, j)
        if fits:
            yield wrapper[i], page[j:j + fits]
            i, j = i + 1, j + fits
            continue
        ahead, behind = skipped(0, page[j].starts, i), skipped(1, wrapper[i].starts, j)
        if ahead <= behind:  # if neither comes again, both parts stand alone
            yield wrapper[i], []
            i += 1
        if behind < ahead or ahead == float("inf"):
            yield None, [page[j]]
            j += 1
    yield from ((part, []) for part in wrapper[i:])
    yield from ((None, [part]) for part in page[j:])


def _resolve(out: list[Part], left: list[Part]) -> None:
    """Append parts that only one side has, as repetitions of the last ones in ``out`` or as optional parts."""
    tokens = _tokens(left)
    for size in range(1, len(left) + 1):
        unit = tokens[:size]
        if len(left) % size == 0 and all(unit) and _tokens(out[-size:]) == unit and unit * (len(left) // size) == tokens:
            group = Part("", inside=out[-size:])
            del out[-size:]
            while _tokens(out[-size:]) == unit:
                group.widen(out[-size:])
                del out[-size:]
            group.widen(left)
            out.append(group)
            return
    for part in left:
        part.optional = True
        part.leave_open()
        out.append(part)


def aligned(wrapper: list[Part], page: list[Part]) -> list[Part]:
    """The wrapper of all pages of ``wrapper`` and of ``page``; both are used up."""
    out: list[Part] = []
    left: tuple[list[Part], list[Part]] = ([], [])
    for known, found in [*_steps(wrapper, page), (None, [])]:
        if known and not found:
            left[0].append(known)
        elif found and not known:
            left[1].extend(found)
        else:
            for parts in left:
                if parts:
                    _resolve(out, parts)
            left = ([], [])
            if known:
                known.widen(found)
                out.append(known)
    return out


def infer(pages: list[list[Part]]) -> list[Part]:
    """The wrapper of some pages; empty if they don't differ, as nothing then tells a template from its content."""
    if all(page == pages[0] for page in pages):
        return []
    wrapper = pages[0]
    for page in pages[1:]:
        wrapper = aligned(wrapper, page)
    return wrapper


def template_texts(wrapper: list[Part], page: list[Part]) -> Iterator[Part]:
    """The texts of a page that belong to its template."""
    for known, found in _steps(wrapper, page):
        for own, other in known.pairs(found) if known else ():
            if other.token != TEXT:
                yield from template_texts(own.inside, other.inside)
            elif own.text is not None and own.text == other.text:
                yield other


def expression(wrapper: list[Part]) -> str:
    """A wrapper as a regular expression over elements, for people; a slot is ``#``."""
    out = []
    for part in wrapper:
        inside = expression(part.inside)
        shown = (part.text or TEXT) if part.token == TEXT else f"<{part.token}>{inside}</>" if part.token else f"({inside})+"
        out.append(f"({shown})?" if part.optional else shown)
    return "".join(out)


def dump(wrapper: list[Part]) -> str:
    def plain(part: Part) -> list:
        return [part.token, part.text, part.optional, [plain(p) for p in part.inside]]
    return json.dumps([plain(p) for p in wrapper])


def load(stored: str) -> list[Part]:
    def part(token: str, text: str | None, optional: bool, inside: list) -> Part:
        return Part(token, text, [part(*p) for p in inside], optional)
    return [part(*p) for p in json.loads(stored)]
