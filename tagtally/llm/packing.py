"""Turns texts into token ids, packed into rows of one length for training.

Each map task tokenizes its documents, cuts those longer than a row into pieces,
and packs the pieces best-fit-decreasing: longest first, each into the row whose
room it fills best.  A segment tree over the amounts of room finds that row.
Nothing is shuffled, and no token is lost or repeated.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How the vocabularies' texts are split before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
ROW_TOKENS = 2048
GROUP_TOKENS = 4_000_000  # tokens that are packed together
CACHED_WORDS = 300_000

PACKED = "n_tokens int, token_ids binary, positions binary, segment_ends array<int>, segments array<struct<doc_id: long, first_token: long, tokens: int>>"


class TokenBytes(dict):
    """Token ids of each word met so far, as 4-byte little-endian numbers."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        # Words come here already split, and splitting a very long one again would overflow the stack.
        self.encoding = tiktoken.Encoding("ranks", pat_str=r"(?s:.+)", mergeable_ranks={base64.b64decode(t): int(i) for t, i in pairs}, special_tokens={})
        self.end = self.encoding.n_vocab
        self.split = regex.compile(PATTERN).findall

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(word), "<u4").tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def ids(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.split(text))), "<u4")


@lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> TokenBytes:
    """A task's tokenizer, kept for the next task of the same Python worker."""
    return TokenBytes(ranks)


class Room:
    """Open rows by the tokens they have room for: a segment tree over 0 to ``most``."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.tree = [0] * (2 * self.leaves)  # open rows in each node's range of room
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.tree[node] += by
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, row) of least room that is ``size`` or more."""
        node = size + self.leaves
        if not self.tree[node]:
            while node > 1 and (node & 1 or not self.tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.rows[room].pop()


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Rows of piece numbers, each row's sizes summing to ``length`` at most."""
    rows: list[list[int]] = []
    room = Room(length)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        left, row = room.take(size) or (length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if left > size:
            room.add(left - size, row)
    return rows


def pack_documents(docs: DataFrame, vocabulary: str, length: int = ROW_TOKENS) -> DataFrame:
    """Rows of up to ``length`` tokens, with the pieces of documents they hold.

    ``docs`` has doc_id and text; other columns are ignored, and a doc_id may
    occur more than once.  ``vocabulary`` is the path of a rank file that the
    session can read; tasks get its contents.  Every document ends with the first
    id that the vocabulary leaves free; a null or empty text is that id alone.

    token_ids   ``length`` ids, filled up with the end id after ``n_tokens``
    positions   each id's position in its segment, starting anew at 0
    segment_ends  0 and the cumulative lengths of the segments
    segments    each segment's document, first token there, and length

    Both binary columns hold 4-byte little-endian numbers.
    """
    ranks = Path(vocabulary).read_bytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(ranks)
        end = np.array([encode.end], "<u4")
        pieces: list[tuple[int, int, np.ndarray]] = []
        held = 0
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.concatenate([encode.ids(text.as_py() or ""), end])
                for at in range(0, len(ids), length):
                    pieces.append((doc, at, ids[at:at + length]))
                    held += len(pieces[-1][2])
                    if held >= GROUP_TOKENS:
                        yield from _rows(pieces, length, encode.end)
                        pieces, held = [], 0
        yield from _rows(pieces, length, encode.end)

    return docs.select("doc_id", "text").mapInArrow(pack, PACKED)


def _rows(pieces: list[tuple[int, int, np.ndarray]], length: int, end: int) -> Iterator[pa.RecordBatch]:
    sizes = np.array([len(ids) for _, _, ids in pieces], int)
    rows = best_fit(sizes, length)
    segment = pa.struct([("doc_id", pa.int64()), ("first_token", pa.int64()), ("tokens", pa.int32())])
    for a in range(0, len(rows), 500):
        out: list[list] = [[], [], [], [], []]
        for row in rows[a:a + 500]:
            ends = np.r_[0, np.cumsum(sizes[row])]
            ids, positions = np.full(length, end, "<u4"), np.zeros(length, "<u4")
            ids[:ends[-1]] = np.concatenate([pieces[i][2] for i in row])
            positions[:ends[-1]] = np.arange(ends[-1]) - np.repeat(ends[:-1], sizes[row])
            held = [{"doc_id": pieces[i][0], "first_token": pieces[i][1], "tokens": len(pieces[i][2])} for i in row]
            for col, x in zip(out, (int(ends[-1]), ids.tobytes(), positions.tobytes(), ends.tolist(), held), strict=True):
                col.append(x)
        kinds = (pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(segment))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, kinds, strict=True)], ["n_tokens", "token_ids", "positions", "segment_ends", "segments"])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's documents as packed token ids, by the vocabulary in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return packed.withColumn("doc_ids", F.col("segments.doc_id"))
