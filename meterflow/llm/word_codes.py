"""Encode texts word by word, each distinct word once per worker.

Byte-level BPE never merges across the space before a word, so a text's ids
are the ids of its space-separated pieces in order. Natural text repeats its
words, and a dictionary lookup costs far less than merging pairs again.
"""

from __future__ import annotations

import functools
import tempfile
import zipfile
from collections.abc import Callable
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession

from meterflow.llm.common import ranges

Encode = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


class _Codes(dict):
    """Piece to number. A piece after an unsafe cut (white space follows the space) has no number.

    New pieces are numbered in ``fresh``, so that those which aren't kept never make the large dictionary grow.
    """

    def __init__(self):
        super().__init__()
        self.fresh: dict[str, int] = {}

    def __missing__(self, piece: str) -> int:
        if not piece or (piece[0].isspace() and piece[-1] != " "):
            return -1
        return self.fresh.setdefault(piece, len(self) + len(self.fresh))


class WordCodes:
    """Ids of whole texts through a cache of at most ``most`` pieces between calls.

    ``encode`` turns a list of texts into all their ids and the number of ids
    of each. It must give a word the same ids wherever the word stands.
    """

    def __init__(self, encode: Encode, most: int = 700_000):
        self.encode, self.most = encode, most
        self.codes = _Codes()
        self.flat = np.zeros(0, dtype=np.uint32)
        self.length = np.zeros(0, dtype=np.int64)

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and how many each text has."""
        pieces: list[str] = []
        counts = np.zeros(len(texts), dtype=np.int64)
        for i, text in enumerate(texts):
            found = text.split(" ")
            found[0] += " "  # marks the piece that has no space before it
            counts[i] = len(found)
            pieces += found
        known = len(self.codes)
        codes = np.fromiter(map(self.codes.__getitem__, pieces), dtype=np.int64, count=len(pieces))
        fresh, self.codes.fresh = self.codes.fresh, {}
        row = np.repeat(np.arange(len(texts)), counts)
        odd = np.unique(row[codes < 0])
        # Texts with an unsafe cut are encoded whole; each stands as one piece.
        flat, length = self.encode([p[:-1] if p[-1] == " " else " " + p for p in fresh] + [texts[i] for i in odd])
        all_flat, all_length = np.concatenate([self.flat, flat]), np.concatenate([self.length, length])
        if len(odd):
            first = np.cumsum(counts) - counts
            keep = ~np.isin(row, odd)
            keep[first[odd]] = True
            codes[first[odd]] = known + len(fresh) + np.arange(len(odd))
            codes, row = codes[keep], row[keep]
        starts = np.cumsum(all_length) - all_length
        taken = all_length[codes]
        ids = all_flat[ranges(starts[codes], taken)]
        per_text = np.bincount(row, weights=taken, minlength=len(texts)).astype(np.int64)
        if fresh and known + len(fresh) <= self.most:
            self.codes.update(fresh)
            self.length = all_length[:known + len(fresh)]
            self.flat = all_flat[:int(self.length.sum())]
        return ids, per_text


@functools.cache
def _package_zip() -> str:
    package = Path(__file__).resolve().parents[1]
    path = Path(tempfile.mkdtemp(prefix="package-")) / f"{package.name}.zip"
    with zipfile.ZipFile(path, "w") as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    return str(path)


def send_package(spark: SparkSession) -> None:
    """Let Python workers import this package, so that what they cache lasts from task to task."""
    spark.sparkContext.addPyFile(_package_zip())
