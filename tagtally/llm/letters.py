"""Character n-grams of whole texts as arrays: the features of the small text models."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtally.llm.words import mix

PIECE = 1 << 20  # characters worked on at a time, which bounds memory for long texts


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def pieces(texts: list[str | None]):
    """Lower-cased code points of several texts at once.

    Yields (codes, text_index): a group of short texts or a part of a long one.
    Everything but letters is a space, and so is the first and last code.
    """
    group, index, held = [], [], 0

    def joined():
        codes = np.frombuffer((" " + " ".join(group) + " ").encode("utf-32-le", "replace"), "<u4")
        owner = np.repeat(np.array([*index, index[-1]]), [1 + len(group[0]), *(len(g) + 1 for g in group[1:]), 1])
        return np.where(_letter_table()[codes], codes, 32).astype(np.uint32), owner

    for i, text in enumerate(texts):
        text = (text or "").lower()
        at = 0
        while at < len(text):
            cut = at + PIECE
            if cut < len(text):  # end with a word where one ends nearby
                cut = max(text.rfind(" ", cut - 1000, cut), at) or cut
                cut = cut if cut > at else at + PIECE
            group.append(text[at:cut])
            index.append(i)
            held += cut - at
            at = cut
            if held >= PIECE:
                yield joined()
                group, index, held = [], [], 0
    if group:
        yield joined()


def gram_ids(codes: np.ndarray, n: int, bits: int) -> np.ndarray:
    """A hashed id below 2**bits for the n-gram that begins at each position but the last n - 1."""
    size = len(codes) - n + 1
    h = np.full(size, n, np.uint64)
    for i in range(n):
        h = h * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + size]
    return (mix(h) >> np.uint64(64 - bits)).astype(np.int32)


def fold(doc_id: str, folds: int) -> Column:
    """The fold a document belongs to, from its id alone."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def sample_by_id(rows: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows, chosen by their doc_id's hash: the same ones each time."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)

