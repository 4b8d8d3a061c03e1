"""Finds, over a whole corpus, the hashed items of each document that occur again.

The items (word windows, shingles) of a corpus outweigh its text, so they are
moved once, as packed bytes: each map task sorts a bounded number of them,
splits them into fragments by hash range and sends every distinct item once.
An item in a third of all documents thus reaches its fragment once per task and
not once per document; its other holders already know that it is repeated.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 2_000_000  # items that a map task holds before it sends them on
FRAGMENT_BYTES = 32 << 20  # of text, whose items one task counts at a time
LEAST_FRAGMENTS = 64  # so that small corpora are spread over many tasks too

SENT = pa.schema([("fragment", pa.int32()), ("sure", pa.bool_()), ("ids", pa.binary()), ("counts", pa.binary()), ("items", pa.binary()), ("flags", pa.binary())])
FOUND = "doc_id long, size long, items array<long>"

Items = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def _packed(h: np.ndarray, width: int) -> bytes:
    return np.ascontiguousarray(h.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def _unpacked(raw: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(raw) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(raw, np.uint8).reshape(-1, width)
    return out.view("<u8").ravel()


def low_bytes(h: np.ndarray, width: int) -> np.ndarray:
    """The part of a hash that travels; the rest is implied by its fragment."""
    return h & np.uint64((1 << (8 * width)) - 1)


def _rows(ids: np.ndarray, doc: np.ndarray, h: np.ndarray, fragment: np.ndarray, sure: bool, flags: np.ndarray, width: int) -> pa.RecordBatch:
    """One row for each fragment; ``fragment`` is sorted, and ``doc`` within it."""
    edges = np.flatnonzero(np.r_[True, fragment[1:] != fragment[:-1], True]) if len(h) else np.zeros(1, int)
    cols: list[list] = [[], [], [], [], [], []]
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        own = np.flatnonzero(np.r_[True, doc[a + 1:b] != doc[a:b - 1], True])
        row = (int(fragment[a]), sure, ids[doc[a:b][own[:-1]]].tobytes(), np.diff(own).astype("<u4").tobytes(), _packed(h[a:b], width), np.packbits(flags[a:b]).tobytes())
        for col, x in zip(cols, row, strict=True):
            col.append(x)
    return pa.record_batch([pa.array(c, t) for c, t in zip(cols, SENT.types, strict=True)], schema=SENT)


def _sent(ids: np.ndarray, sizes: np.ndarray, h: np.ndarray, fragments: int, width: int) -> Iterator[pa.RecordBatch]:
    doc = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
    order = np.argsort(h, kind="stable")
    ranked = h[order]
    again = np.zeros(len(h) + 1, bool)
    again[1:-1] = ranked[1:] == ranked[:-1]
    follows, led = again[:-1], again[1:]
    for pick, sure in ((order[~follows], False), (order[follows], True)):
        at = np.sort(pick)
        shared = np.zeros(len(h), bool)
        shared[order[led]] = True
        part = ((h[at] >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int32)
        if sure:  # these need no counting, so any fragment may carry them: deal them out evenly by document
            part = (ids[doc[at]] % fragments).astype(np.int32)
        by = np.argsort(part, kind="stable")
        at = at[by]
        if len(at):
            yield _rows(ids, doc[at], h[at], part[by], sure, shared[at], width)


def repeated_items(docs: DataFrame, items: Items, width: int, with_sizes: bool) -> DataFrame:
    """Rows (doc_id, size, items) that together hold each document's repeated items.

    ``docs`` has doc_id (unique) and text.  ``items`` turns a text column into
    hashed items and the texts' bounds in them.  An item is repeated when it
    occurs more than once among all items.  Hashes are compared by their lowest
    ``width`` bytes and their fragment.  A document may have many rows, each
    with part of its repeated items; with ``with_sizes`` one row a document has
    ``size``, the number of its items, and no items (elsewhere size is null).
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = max(LEAST_FRAGMENTS, math.ceil(size / FRAGMENT_BYTES))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        total = 0

        def flush() -> Iterator[pa.RecordBatch]:
            ids, sizes, h = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            if with_sizes:
                yield pa.record_batch([pa.array([x], t) for x, t in zip((int(ids[0] % fragments), None, ids.tobytes(), sizes.astype("<u4").tobytes(), b"", b""), SENT.types, strict=True)], schema=SENT)
            if len(h):
                yield from _sent(ids, sizes, h, fragments, width)

        for batch in batches:
            texts, ids = batch.column("text"), np.asarray(batch.column("doc_id"), np.int64)
            for a in range(0, len(ids), 500):
                h, bounds = items(texts.slice(a, 500))
                held.append((ids[a:a + 500], np.diff(bounds), h))
                total += len(h)
                if total >= CHUNK:
                    yield from flush()
                    total = 0
        if held:
            yield from flush()

    def count(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        out = []
        for r in rows:
            if r["sure"] is None:
                ids = np.frombuffer(r["ids"], "<i8")
                out.append(pa.table({"doc_id": ids, "size": np.frombuffer(r["counts"], "<u4").astype(np.int64), "items": pa.array([[]] * len(ids), pa.list_(pa.int64()))}))
        rows = [r for r in rows if r["sure"] is not None]
        if rows:
            h = [_unpacked(r["items"], width) for r in rows]
            counted = np.concatenate([x for x, r in zip(h, rows, strict=True) if not r["sure"]] or [h[0][:0]])
            order = np.argsort(counted)
            ranked = counted[order]
            same = np.zeros(len(counted) + 1, bool)
            same[1:-1] = ranked[1:] == ranked[:-1]
            met = np.zeros(len(counted), bool)
            met[order] = same[:-1] | same[1:]
            at = 0
            for x, r in zip(h, rows, strict=True):
                hit = np.ones(len(x), bool)
                if not r["sure"]:
                    hit = met[at:at + len(x)] | np.unpackbits(np.frombuffer(r["flags"], np.uint8), count=len(x)).astype(bool)
                    at += len(x)
                counts = np.frombuffer(r["counts"], "<u4").astype(np.int64)
                ends = np.r_[0, np.cumsum(hit)][np.r_[0, np.cumsum(counts)]]
                some = np.diff(ends) > 0
                bounds = np.r_[0, ends[1:][some]].astype(np.int32)
                lists = pa.ListArray.from_arrays(bounds, x[hit].astype(np.int64))
                ids = np.frombuffer(r["ids"], "<i8")[some]
                out.append(pa.table({"doc_id": ids, "size": pa.nulls(len(ids), pa.int64()), "items": lists}))
        return pa.concat_tables(out)

    sent = docs.select("doc_id", "text").mapInArrow(send, "fragment int, sure boolean, ids binary, counts binary, items binary, flags binary")
    return sent.groupBy(F.col("fragment")).applyInArrow(count, FOUND)
