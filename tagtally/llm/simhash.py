"""Groups documents whose SimHash fingerprints differ in a few bits at most.

All distinct fingerprints are compared exactly, tile by tile, with exclusive-or
and bit counts.  A tile holds the fingerprints with equal population counts in
each part of the 64 bits.  One differing bit changes one count by one, so tiles
whose counts differ by more than the radius are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm.links import components
from tagtally.llm.storage import keep

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
BLOCK = 16384  # fingerprints of one tile that a task compares with as many others
SIDE = 1024  # fingerprints on each side of one comparison in memory
PARTS = (2, 4, 8, 16)  # into how many parts a fingerprint may be cut to count its bits


def similar_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id), one for each document.

    ``docs`` has doc_id (long, unique) and text; other columns are ignored.  A bit
    of the fingerprint is 1 if it is set in over half of the hashes of the text's
    ``words``-word shingles, A-Z in lower case and repeats included; a shorter text
    is one shingle.  Documents link when their fingerprints differ in at most
    ``radius`` bits, and ``component_id`` is the smallest doc_id that links lead to,
    the document itself included.

    A null or blank text has fingerprint zero and links like any other.  An empty
    table gives an empty table.
    """
    spark = docs.sparkSession

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()), "fingerprint": pa.array(found.view(np.int64))})

    each = keep(spark, docs.select("doc_id", "text").mapInArrow(prints, "doc_id long, fingerprint long"), "fingerprints")
    distinct = keep(spark, each.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = components(near_pairs(distinct, radius)).withColumnRenamed("node", "first")
    named = distinct.join(groups, "first", "left").select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    return each.join(named, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def fingerprint(text: str | None, k: int = SHINGLE_WORDS) -> int:
    """The majority of each bit over the hashes of a text's shingles."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only the six separators split
    if not words:
        return 0
    k = min(k, len(words))
    shingles = map(b" ".join, zip(*[islice(words, i, None) for i in range(k)], strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(words) - k + 1)
    ones = np.zeros(64, np.int64)
    for a in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[a:a + (1 << 16)].astype(">u8").view(np.uint8)).reshape(-1, 64).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _parts(distinct: int) -> int:
    """The fewest parts with which the fullest tile of evenly spread fingerprints takes a few blocks."""
    fullest = {k: (comb(64 // k, 32 // k) / 2 ** (64 // k)) ** k for k in PARTS}
    return next((k for k in PARTS if distinct * fullest[k] <= 4 * BLOCK), PARTS[-1])


def _tile(parts: int, radius: int) -> tuple[Column, list[int]]:
    """A fingerprint's tile as one number, and what to take from it to reach half of the tiles within the radius.

    The other half reaches this tile in the same way, so two tiles meet once.
    """
    width = 64 // parts
    base = width + 1 + 2 * radius  # room for counts that no fingerprint has
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", i * width).bitwiseAND(F.lit((1 << width) - 1))).cast("long") for i in range(parts)]
    changes = {(0,) * parts}
    for _ in range(radius):
        changes |= {(*c[:i], c[i] + d, *c[i + 1:]) for c in changes for i in range(parts) for d in (-1, 1)}
    steps = [sum(d * base**i for i, d in enumerate(c)) for c in changes]
    return sum(((c + radius) * base**i for i, c in enumerate(counts)), F.lit(0)), [s for s in steps if s > 0]


def near_pairs(distinct: DataFrame, radius: int) -> DataFrame:
    """Pairs (a, b) of ``first`` whose fingerprints differ in at most ``radius`` bits.

    A tile with many fingerprints is cut into blocks, and each block meets each
    other in a task of its own.
    """
    own, steps = _tile(_parts(distinct.count()), radius)
    reached = F.explode(F.array(*[F.lit(s).cast("long") for s in (0, *steps)]))
    placed = distinct.select("fingerprint", "first", own.alias("own"), reached.alias("step")).select("fingerprint", "first", (F.col("step") == 0).alias("home"), (F.col("own") - F.col("step")).alias("tile"))
    held = placed.groupBy("tile").agg(F.count_if("home").alias("at_home"), F.count("*").alias("held")).where("at_home > 0 AND held > 1")
    blocks = placed.join(held, "tile").withColumn("blocks", F.ceil(F.col("held") / BLOCK).cast("int")).withColumn("block", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
    left = F.expr("filter(transform(sequence(0, blocks - 1), j -> struct(block AS row, j AS col, true AS left)), c -> home)")
    right = F.expr("transform(sequence(0, if(home, block, blocks - 1)), i -> struct(i AS row, block AS col, false AS left))")
    return blocks.select("tile", "fingerprint", "first", F.explode(F.concat(left, right)).alias("met")).select("tile", "fingerprint", "first", "met.*").groupBy("tile", "row", "col").applyInArrow(lambda t: _compared(t, radius), "a long, b long")


def _compared(table: pa.Table, radius: int) -> pa.Table:
    """The near pairs between the left and the right fingerprints of one task."""
    left = table["left"].to_numpy()
    bits, first = table["fingerprint"].to_numpy().view(np.uint64), table["first"].to_numpy()
    x, ids, y, others = bits[left], first[left], bits[~left], first[~left]
    found = [np.zeros((2, 0), np.int64)]
    for a in range(0, len(x), SIDE):
        for b in range(0, len(y), SIDE):
            i, j = np.nonzero(np.bitwise_count(x[a:a + SIDE, None] ^ y[None, b:b + SIDE]) <= radius)
            found.append(np.stack([ids[a + i], others[b + j]])[:, ids[a + i] != others[b + j]])
    a, b = np.concatenate(found, 1)
    return pa.table({"a": a, "b": b})


def document_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprints of the folder's documents and the groups they form."""
    return similar_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
