"""Removes long passages that occur more than once in a corpus.

Every window of a fixed number of consecutive words gets a rolling
(Rabin-Karp) hash.  Spark counts the hashes over all documents; windows that
occur again anywhere, in the same document too, are merged into maximal
intervals of words, and these are cut out.  All copies of a passage go, the
first one included.  Windows are judged on the input, not on what is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm.repeats import low_bytes, repeated_items
from tagtally.llm.words import window_hashes, word_hashes

WINDOW = 35
WIDTH = 7  # bytes of a window's hash that are compared, beside its fragment

CUT = "doc_id long, kept string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def cut_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Rows (doc_id, kept, n_words, n_removed, removed), one for each document.

    ``docs`` has doc_id (long, unique) and text; other columns are ignored.
    ``removed`` lists the cut intervals of word positions, end exclusive, and
    ``kept`` the other words, unchanged and joined by one space.  A null text
    counts as empty, and a text shorter than ``window`` words stays whole.  An
    empty table gives an empty table.

    Two different windows are taken for equal with a chance of one in 2**61 or
    less for each pair.
    """

    def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, ends = word_hashes(texts)
        h, start = window_hashes(words, ends, window)
        return h, np.searchsorted(start, ends)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                yield _cut(part.column("doc_id"), part.column("text"), part.column("repeated"), window)

    texts = docs.select("doc_id", "text")
    repeated = repeated_items(texts, windows, WIDTH, with_sizes=False)
    by_doc = repeated.groupBy("doc_id").agg(F.flatten(F.collect_list("items")).alias("repeated"))
    return texts.join(by_doc, "doc_id", "left").mapInArrow(cut, CUT)


def _cut(ids: pa.Array, texts: pa.Array, repeated: pa.Array, window: int) -> pa.RecordBatch:
    words, ends = word_hashes(texts)
    hashes, start = window_hashes(words, ends, window)
    hashes, at = low_bytes(hashes, WIDTH).astype(np.int64), np.searchsorted(start, ends)
    kept, gone, spans = [], [], []
    for i, text in enumerate(texts.to_pylist()):
        own = (text or "").encode().split()  # the same six separators as the hashes
        edges = np.zeros(0, int)
        if repeated[i].is_valid:
            hit = start[at[i]:at[i + 1]][np.isin(hashes[at[i]:at[i + 1]], repeated[i].values.to_numpy())] - ends[i]
            cover = np.zeros(len(own) + 1, np.int64)
            np.add.at(cover, hit, 1)
            np.add.at(cover, hit + window, -1)
            covered = np.r_[False, np.cumsum(cover)[:-1] > 0, False]
            edges = np.flatnonzero(covered[1:] != covered[:-1])
        pairs = edges.reshape(-1, 2).tolist()
        rest = np.r_[0, edges, len(own)].reshape(-1, 2).tolist()
        kept.append(b" ".join([w for a, b in rest for w in own[a:b]]).decode() if pairs else b" ".join(own).decode())
        gone.append(sum(b - a for a, b in pairs))
        spans.append([{"start": a, "end": b} for a, b in pairs])
    return pa.record_batch({
        "doc_id": ids, "kept": pa.array(kept, pa.string()), "n_words": pa.array(np.diff(ends)), "n_removed": pa.array(gone, pa.int64()),
        "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    })


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """For each of the folder's documents: its words, how many were cut, and the rest's digest."""
    cut = cut_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "removed")
