"""Groups documents whose sets of word n-grams overlap almost wholly (Jaccard join).

The n-grams of the corpus have one global order, that of their hashes, and the
order is cut into fragments.  Work on n-grams happens fragment by fragment: each
finds the n-grams that several documents share, and each counts the overlap of a
pair of documents within it; the partial counts are summed per pair.

What keeps the join small, without losing a link:

- A document links only if enough of its n-grams occur in other documents, so
  most documents leave after the first pass over the fragments.
- Documents with equal sets are one representative from there on.
- Two sets can only link if they share one of their rarest n-grams (the prefix).
- A hot n-gram's documents first meet only the most typical of them.  Pairs that
  are in one group after that need no comparison; the others are compared by how
  many shared n-grams they have in each range of the order, which bounds their
  overlap, and by an exact count where the bound allows a link.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm.links import components
from tagtally.llm.repeats import repeated_items
from tagtally.llm.storage import keep
from tagtally.llm.words import shingle_sets, word_hashes

SHINGLE_WORDS = 5
PERCENT = 75
WIDTH = 6  # bytes of an n-gram's hash; a chance match shifts one overlap by one at most
SEGMENTS = 8  # fragments in which a pair's overlap is counted
RANGES = 64  # counts that bound a pair's overlap
SLOTS = 1 << 22  # at most as many numbers are broadcast to find the likely documents' n-grams
BLOCK = 1024  # documents of one n-gram that are compared with as many others at a time


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id), one for each document.

    ``docs`` has doc_id (long, unique) and text; other columns are ignored.  A
    document's set holds its distinct ``words``-word n-grams, A-Z in lower case;
    a shorter text is one n-gram.  Two documents link when 100 times their
    intersection is at least ``percent`` times their union.  ``component_id`` is
    the smallest doc_id that links lead to, the document itself included.

    A null or blank text has an empty set and links with nothing.  An empty
    table gives an empty table.
    """
    spark = docs.sparkSession

    def sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return shingle_sets(*word_hashes(texts, lower=True), words)

    found = keep(spark, repeated_items(docs, sets, WIDTH, with_sizes=True), "shared-ngrams")
    members = keep(spark, _equal_sets(found), "equal-sets")
    likely = members.where(f"doc_id = same_as AND n > 0 AND 100 * shared >= {percent} * n").select("doc_id", "n")
    rare = keep(spark, _by_rarity(found, likely, percent), "ranked-ngrams")
    near = _links(spark, rare, percent)
    groups = near.select(F.col("node").alias("same_as"), "component")
    return members.join(groups, "same_as", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "same_as").alias("component_id"))


def _equal_sets(found: DataFrame) -> DataFrame:
    """Each document's set size, its shared n-grams, and the first document with an equal set."""
    digest = {c: F.expr(f"bit_xor(aggregate(items, 0L, (a, i) -> a ^ xxhash64(i, {seed})))") for seed, c in enumerate("xy")}
    each = found.groupBy("doc_id").agg(F.sum("size").alias("n"), F.sum(F.size("items")).alias("shared"), *[d.alias(c) for c, d in digest.items()])
    whole = F.expr("n > 0 AND shared = n")
    first = each.where(whole).groupBy("n", "x", "y").agg(F.min("doc_id").alias("first"))
    return each.join(first.withColumn("shared", F.col("n")), ["n", "shared", "x", "y"], "left").select("doc_id", "n", "shared", F.coalesce("first", "doc_id").alias("same_as"))


def _by_rarity(found: DataFrame, likely: DataFrame, percent: int) -> DataFrame:
    """Of each likely document, the n-grams it shares with other likely ones, rarest first.

    ``prefix`` is how many of the rarest it takes so that every document that
    links with it has one of them among its own.  ``ranges`` counts the n-grams
    by range of the global order.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).alias("slot")
    taken = F.broadcast(likely.select(slot).distinct())  # so most n-grams of other documents aren't shuffled
    some = found.where(F.size("items") > 0).select("doc_id", "items", slot).join(taken, "slot", "left_semi")
    grams = some.join(likely.select("doc_id"), "doc_id", "left_semi").select("doc_id", F.explode("items").alias("item"))
    common = grams.groupBy("item").count().where("count > 1")
    shared = grams.join(common, "item").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("count", "item")))["item"].alias("items"))
    least = F.ceil(F.col("n") * percent / 100)

    def count_ranges(batches):
        for batch in batches:
            lists = batch.column("items")
            ends = np.asarray(lists.offsets, np.int64)
            values = np.asarray(lists.flatten(), np.int64)
            row = np.repeat(np.arange(len(lists)), np.diff(ends))
            counts = np.bincount(row * RANGES + (values >> (8 * WIDTH - 6)), minlength=len(lists) * RANGES).astype("<u4").reshape(-1, RANGES)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([c.tobytes() for c in counts], pa.binary())], [*batch.schema.names, "ranges"])

    kept = shared.join(likely, "doc_id").where(F.size("items") >= least).select("doc_id", "n", "items", (F.size("items") - least + 1).cast("int").alias("prefix"))
    return kept.mapInArrow(count_ranges, "doc_id long, n long, items array<long>, prefix int, ranges binary")


def _overlapping(pairs: DataFrame, rare: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that link, by exact overlaps counted in each segment and summed."""
    segment = lambda i: F.filter("items", lambda x: F.shiftright(x, 8 * WIDTH - 3) == i)
    parts = rare.select("doc_id", "n", F.explode(F.array(*[F.struct(F.lit(i).alias("segment"), segment(i).alias("grams")) for i in range(SEGMENTS)])).alias("s")).select("doc_id", "n", "s.*")
    left = parts.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), "segment", F.col("grams").alias("grams_a"))
    right = parts.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), "segment", F.col("grams").alias("grams_b"))
    partial = pairs.join(left, "a").join(right, ["b", "segment"]).select("a", "b", "n_a", "n_b", F.size(F.array_intersect("grams_a", "grams_b")).alias("common"))
    total = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common"))
    return total.where(f"100 * common >= {percent} * (n_a + n_b - common)").select("a", "b")


def _links(spark: SparkSession, rare: DataFrame, percent: int) -> DataFrame:
    """Rows (node, component) of the documents in ``rare`` that link with another."""
    postings = rare.select("doc_id", "n", (F.col("n") - F.size("items")).alias("own"), F.explode(F.slice("items", 1, F.col("prefix"))).alias("item"))
    typical = postings.groupBy("item").agg(F.min(F.struct("own", "doc_id", "n")).alias("t"))
    fits = f"100 * least(n, t.n) >= {percent} * greatest(n, t.n)"
    pairs = postings.join(typical, "item").where(fits).where("doc_id <> t.doc_id").select(F.greatest("doc_id", "t.doc_id").alias("a"), F.least("doc_id", "t.doc_id").alias("b")).distinct()
    first = keep(spark, components(_overlapping(pairs, rare, percent)), "first-groups")

    label = F.coalesce("component", "doc_id").alias("label")
    labelled = keep(spark, postings.join(first.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("doc_id", "item", label), "postings")
    sizes = labelled.groupBy("item", "label").count().groupBy("item").agg(F.sum("count").alias("held"), F.max(F.struct("count", "label")).alias("top"))
    split = keep(spark, sizes.where("held > top.count").select("item", "held", (F.col("held") - F.col("top.count")).alias("few"), F.col("top.label").alias("top")), "split-ngrams")
    open_ = labelled.join(split, "item").join(rare.select("doc_id", "n", "ranges"), "doc_id")
    tasks = math.ceil((split.agg(F.sum("held")).first()[0] or 0) / BLOCK) + 1
    rest = _blocks(open_, tasks).groupBy("task", "row", "col").applyInArrow(lambda t: _possible(t, percent), "a long, b long").distinct()
    return components(first.select(F.col("node").alias("a"), F.col("component").alias("b")).union(_overlapping(rest, rare, percent)))


def _blocks(postings: DataFrame, tasks: int) -> DataFrame:
    """Deal each n-gram's documents to tasks: short lists many to a task, long ones block by block.

    Of two documents in different groups, one at least isn't in the n-gram's largest
    group.  These few are cut into rows of blocks and all documents into columns, so
    that the many are copied once for each block of the few.
    """
    rows, cols = (F.greatest(F.ceil(F.col(c) / BLOCK), F.lit(1)).cast("int") for c in ("few", "held"))
    place = F.xxhash64("doc_id")
    cells = lambda n, cell: F.transform(F.sequence(F.lit(0), n - 1), cell)
    whole = F.col("held") <= BLOCK
    few = cells(cols, lambda j: F.struct(F.pmod(place, rows).cast("int").alias("row"), j.alias("col"), F.lit(True).alias("few")))
    every = cells(rows, lambda i: F.struct(i.alias("row"), F.pmod(place, cols).cast("int").alias("col"), F.lit(False).alias("few")))
    dealt = F.when(F.col("label") != F.col("top"), F.concat(few, every)).otherwise(every)
    task = F.when(whole, F.pmod(F.xxhash64("item"), F.lit(tasks))).otherwise(F.col("item"))
    return postings.select("doc_id", "item", "label", "top", "n", "ranges", task.alias("task"), F.explode(dealt).alias("c")).select("*", "c.*").drop("c")


def _possible(table: pa.Table, percent: int) -> pa.Table:
    """Pairs of different labels under one n-gram whose bound on the overlap allows a link."""
    table = table.sort_by([("item", "ascending"), ("few", "ascending"), ("doc_id", "ascending")])
    item, doc, label, top, n, few = (table[c].to_numpy() for c in ("item", "doc_id", "label", "top", "n", "few"))
    ranges = np.frombuffer(b"".join(table["ranges"].to_pylist()), "<u4").reshape(-1, RANGES).astype(np.int32)
    edges = np.flatnonzero(np.r_[True, item[1:] != item[:-1], True])
    found = []
    for s, e in zip(edges[:-1], edges[1:], strict=True):
        cut = s + np.searchsorted(few[s:e], True)
        for i in range(cut, e):  # each of the few meets the many, and those of the few before it
            other = s + np.flatnonzero((label[s:cut] != label[i]) & ((label[s:cut] == top[i]) | (doc[s:cut] < doc[i])))
            most = np.minimum(ranges[i], ranges[other]).sum(1)
            hit = other[100 * most >= percent * (n[i] + n[other] - most)]
            if len(hit):
                found.append(np.stack([np.maximum(doc[i], doc[hit]), np.minimum(doc[i], doc[hit])]))
    a, b = np.unique(np.concatenate(found, 1), axis=1) if found else np.zeros((2, 0), np.int64)
    return pa.table({"a": a, "b": b})


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of near-equal documents in the folder's corpus."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
