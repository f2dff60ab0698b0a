"""Token ids of whole texts, for use inside tasks."""

from __future__ import annotations

import json
from array import array
from itertools import filterfalse

import numpy as np
from tokenizers import Tokenizer

# str.split() also splits at these four, which tokenizers keep as characters of a word.
SEPARATORS = "\x1c\x1d\x1e\x1f"
PROBES = ("ab cd", "ab  cd\n", "Ab, cd. ef", "it's 12,5 été.\n\nB2")


class TextEncoder:
    """Encodes texts with a tokenizer file's JSON, without special tokens.

    Where the tokenizer drops white space and treats words apart (probed at start), the ids of
    a text are those of its words in a row. They are then remembered, at most `max_words`
    of them, since most words of a text have been seen before. Any other tokenizer encodes
    whole texts. Ids come as little-endian unsigned 32-bit integers.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 1_000_000):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._max_words = max_words
        self._known: dict[str, bytes] = {}
        self._by_word = all(self._whole(p) == b"".join(self._whole(w) for w in p.split()) for p in PROBES)
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        vocabulary = self._tokenizer.get_vocab()
        self._word_ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._word_ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self._marks = {m: self._whole(m) for m in ",."}
        self._apart: dict[str, bool] = {}

    def _whole(self, text: str) -> bytes:
        coded = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        return array("I", coded.ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of one text; NULL counts as the empty text."""
        if not text:
            return b""
        if not self._by_word or any(c in text for c in SEPARATORS):
            return self._whole(text)
        words = text.split()
        try:
            return b"".join(map(self._known.__getitem__, words))
        except KeyError:
            self._learn(words)
            return b"".join(map(self._known.__getitem__, words))

    def _learn(self, words: list[str]) -> None:
        known = self._known
        if len(known) > self._max_words:
            known.clear()
        new = set(filterfalse(known.__contains__, words))
        # A word of letters before a comma or full stop mostly has the ids of both in a row.
        stems = {w: w[:-1] for w in new if w[-1] in self._marks and w[:-1].isalpha() and self._stands_apart(w[-2:])}
        plain = list(filterfalse(known.__contains__, {stems.get(w, w) for w in new}))
        letters = [w for w in plain if w.isalpha()]
        if not self._learn_together(letters):
            letters = []
        for word in set(plain).difference(letters):
            known[word] = self._whole(word)
        for word, stem in stems.items():
            known[word] = known[stem] + self._marks[word[-1]]

    def _stands_apart(self, end: str) -> bool:
        """Whether the mark after this letter has ids of its own.

        It has none of its own after letters that the tokenizer turns into several characters,
        such as the Turkish dotted capital I.
        """
        if end not in self._apart:
            self._apart[end] = all(self._whole(w + end) == self._whole(w + end[0]) + self._marks[end[1]] for w in ("", "ab"))
        return self._apart[end]

    def _learn_together(self, words: list[str]) -> bool:
        """Encode words of letters in one go, if the ids show where each word ends."""
        ids = np.frombuffer(self._whole(" ".join(words)), np.uint32)
        ends = np.flatnonzero(self._word_ends[ids]) + 1
        if len(ends) != len(words):
            return False
        coded, start = ids.tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist()):
            self._known[word] = coded[start:end]
            start = end
        return True


_encoders: dict[int, TextEncoder] = {}


def encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this Python worker, kept from task to task."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(tokenizer_json)
    return _encoders[key]
