"""Tokenisation word by word, with the results of frequent words remembered."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache

import numpy as np


def load_tokenizer(path: str):
    """The tokenizer of a JSON file, for one task: it starts no threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class PieceCache:
    """What ``encode`` gives for each piece of text, remembered within bounds.

    ``first`` is a first tier of frequent pieces that always stays.  Other
    pieces are kept beside it until they hold ``room`` characters (ten more
    for each piece).  They then become the older half: a piece found there
    moves to the new half, and the rest goes when that is full in turn.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence], first: dict | None = None, room: int = 6_000_000):
        self.encode, self.first, self.room = encode, first or {}, room
        self.known, self.older, self.used = dict(self.first), {}, 0

    def of(self, pieces: list[str]) -> Iterable:
        """The result of every piece, in order."""
        missing = set(pieces).difference(self.known)
        if missing:
            size = sum(map(len, missing)) + 10 * len(missing)
            if self.used and self.used + size > self.room:
                self.known, self.older, self.used = dict(self.first), self.known, 0
                missing = set(pieces).difference(self.known)
                size = sum(map(len, missing)) + 10 * len(missing)
            self.used += size
            # An intersection with a dict would go through the whole dict.
            again = {piece: self.older[piece] for piece in missing if piece in self.older}
            self.known.update(again)
            new = list(missing.difference(again))
            for at in range(0, len(new), 4096):
                part = new[at : at + 4096]
                self.known.update(zip(part, self.encode(part)))
        return map(self.known.__getitem__, pieces)


#: A word of its own to every tokenizer of words.  It stands between words that are encoded in one call.
MARK = "\x01"


def encoded_words(encoder, words: list[str], at_once: int = 64) -> list[bytes]:
    """The token ids of each word as little-endian 32-bit numbers.

    Words are joined for the encoder, which costs less than one text for each,
    and their ids are cut apart again at the marks.
    """
    ids_of = lambda texts: [np.array(e.ids, "<u4") for e in encoder.encode_batch_fast(texts, add_special_tokens=False)]
    mark = ids_of([MARK])[0]
    if len(mark) != 1 or any(MARK in word for word in words):
        return [ids.tobytes() for ids in ids_of(words)]
    found = []
    for ids in ids_of([f" {MARK} ".join(words[at : at + at_once]) for at in range(0, len(words), at_once)]):
        ends, raw = (4 * np.flatnonzero(ids == mark[0])).tolist(), ids.tobytes()
        found += [raw[start:end] for start, end in zip([0, *(end + 4 for end in ends)], [*ends, len(raw)])]
    return found


@lru_cache(maxsize=2)
def word_ids(path: str) -> PieceCache:
    """The token ids of words as little-endian 32-bit numbers, by the tokenizer of a JSON file.

    A Python worker keeps what it knows for its later tasks.
    """
    encoder = load_tokenizer(path)
    return PieceCache(lambda words: encoded_words(encoder, words), room=10_000_000)
