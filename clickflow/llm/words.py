"""A per-worker memory of what a tokenizer makes of each word."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any


class WordMemory:
    """Looks words up and computes only those not seen before.

    ``compute`` maps a list of distinct words to their values. At most about
    ``limit`` words are kept; when more come in, the memory starts afresh. Words
    over ``longest`` characters are computed but never kept, so the size is
    bounded whatever the texts hold.
    """

    def __init__(self, compute: Callable[[list], Iterable[Any]], limit: int = 400_000, longest: int = 80):
        self.compute, self.limit, self.longest = compute, limit, longest
        self.known: dict = {}

    def __call__(self, words: list) -> list:
        missing = set(words).difference(self.known)
        if missing and len(self.known) + len(missing) > self.limit:
            self.known = {}
            missing = set(words)
        if missing:
            new = list(missing)
            self.known.update(zip(new, self.compute(new), strict=True))
        values = list(map(self.known.__getitem__, words))
        for word in missing:
            if len(word) > self.longest:
                del self.known[word]
        return values
