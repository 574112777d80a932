"""Token ids of whole texts, looked up word by word."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

END_OF_TEXT = 2
_MOST_WORDS = 1_200_000
_MARK = b"\x01"  # a character that is one token by itself
_PLAIN = re.compile(rb"([a-z]+)([!-&(-/:-@\[-`{-~]*)").fullmatch  # letters and the marks behind them, but no apostrophe


def _keeps_plain(tokenizer: Tokenizer) -> bool:
    """Whether a plain word reaches the model unchanged, as its letters and its marks."""
    letters, marks = "abcdefghijklmnopqrstuvwxyz", "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
    text, split = letters + marks, tokenizer.pre_tokenizer
    same = tokenizer.normalizer is None or tokenizer.normalizer.normalize_str(text) == text
    return same and split is not None and [part for part, _ in split.pre_tokenize_str(text)] == [letters, marks]


def tokenizer_path(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordTokens:
    """Ids of a tokenizer that drops white space and never joins two words.

    For such a tokenizer the ids of a text are those of its words in order, so
    each distinct word is encoded once and then looked up. ``ids`` returns the
    little-endian 16-bit numbers as bytes.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._plain = _keeps_plain(self._tokenizer)
        self._known: dict[bytes, bytes] = {}
        (self._mark,) = self._encode([_MARK])[0]

    def _encode(self, texts: list[bytes]) -> list[np.ndarray]:
        found = self._tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(f.ids, "<u2") for f in found]

    def _learn_plain(self, words: set[bytes]) -> list[bytes]:
        """Look up plain words in the vocabulary's model alone, which takes a third of the time; returns the others."""
        others, known, tokenize = [], self._known, self._model.tokenize
        for word in words:
            plain = _PLAIN(word)
            if plain is None:
                others.append(word)
                continue
            ids = b""
            for part in plain.groups():
                if part and part not in known:
                    known[part] = array("H", [t.id for t in tokenize(part.decode())]).tobytes()
                ids += known[part] if part else b""
            known[word] = ids
        return others

    def _learn(self, words: list[bytes]) -> None:
        """Encode many words in one text, with a mark between them: a call for each would take twice as long."""
        for at in range(0, len(words), 500):
            part = words[at:at + 500]
            (ids,) = self._encode([b" \x01 ".join(part)])
            ends = np.flatnonzero(ids == self._mark).tolist()
            data = ids.tobytes()
            for word, start, end in zip(part, [0, *(e + 1 for e in ends)], [*ends, len(ids)], strict=True):
                self._known[word] = data[2 * start:2 * end]

    def ids(self, texts: list[str | None]) -> list[bytes]:
        # the vocabulary's special markers are found before a text is lower-cased
        marked = {i: text for i, text in enumerate(texts) if text and "<|" in text}
        known = dict(zip(marked, (ids.tobytes() for ids in self._encode([t.encode() for t in marked.values()]))))
        split = [b"" if i in marked else (text or "").encode().lower() for i, text in enumerate(texts)]
        return [known.get(i, ids) for i, ids in enumerate(self._looked_up([data.split() for data in split]))]

    def _looked_up(self, split: list[list[bytes]]) -> list[bytes]:
        if len(self._known) > _MOST_WORDS:
            self._known = {}
        # one lookup for each word; only the gaps are looked up again once their words are known
        found = [list(map(self._known.get, ws)) for ws in split]
        gaps = [[i for i, ids in enumerate(row) if ids is None] for row in found]
        missing = {ws[i] for ws, at in zip(split, gaps) for i in at}
        marked = [w for w in missing if _MARK in w]
        self._known.update(zip(marked, (ids.tobytes() for ids in self._encode(marked))))
        missing.difference_update(marked)
        self._learn(self._learn_plain(missing) if self._plain else list(missing))
        for ws, row, at in zip(split, found, gaps):
            for i in at:
                row[i] = self._known[ws[i]]
        return [b"".join(row) for row in found]


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """The tokenizer at ``path``, loaded once in each worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(path)
