"""Texts as pieces that a tokenizer encodes independently, so that each distinct piece is encoded once per worker.

Tokenizers that split at white space never merge across the space before a
word. A text is therefore cut at every space that follows another character
than a space and precedes a visible one. That space belongs to the piece after
it and isn't stored with it.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain

import numpy as np

CUT = re.compile(r"(?<=[^ ]) (?=\S)")
#: Marks a text's first piece, which has no space before it. Stored text can't hold a lone surrogate.
OPENING = "\udc00"


class PieceNumbers:
    """Numbers the distinct pieces of texts and passes new ones, in order of number, to ``learn``.

    Once more than ``most`` pieces are known, ``forget`` is called and
    numbering starts anew with the next texts, so memory stays bounded.
    """

    def __init__(self, learn: Callable[[list[str]], None], forget: Callable[[], None], most: int = 500_000,
                 mark_opening: bool = False):
        self.learn, self.forget, self.most, self.mark_opening = learn, forget, most, mark_opening
        self.known: dict[str, int] = {}

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The piece numbers of all texts in order, and how many each text has (one at least)."""
        if len(self.known) > self.most:
            self.known.clear()
            self.forget()
        found = [text.split(" ") for text in texts]
        # Splitting at all spaces is right unless white space follows one, or the text begins with one.
        distinct = dict.fromkeys(chain.from_iterable(found))
        wrong = {piece for piece in distinct if not piece or piece[0].isspace()}
        if wrong:
            found = [pieces if wrong.isdisjoint(pieces) else CUT.split(text) for pieces, text in zip(found, texts)]
        if self.mark_opening:
            for pieces in found:
                pieces[0] += OPENING
        if wrong or self.mark_opening:
            distinct = dict.fromkeys(chain.from_iterable(found))
        new = [piece for piece in distinct if piece not in self.known]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.learn(new)
        counts = np.array([len(pieces) for pieces in found], dtype=np.int64)
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(found)), dtype=np.int64, count=int(counts.sum()))
        return numbers, counts


def per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of the pieces' values for each text, in 64-bit integers."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
