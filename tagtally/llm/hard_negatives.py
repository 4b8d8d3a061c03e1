"""Mines hard negatives: vectors of another label that score close to a positive.

Every vector is stored with its angles to a few reference directions.  By the
triangle inequality the angle between two vectors is at least the difference of
their angles to a reference, and at most the sum.  The cosines of these limits,
times both norms, bound the score; only vectors whose bounds overlap the wanted
window of scores get their exact integer score.

Anchors meet all rows in blocks of bounded size.  Each block returns its few best
rows for an anchor, and the best of all are chosen from those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtally.llm.storage import keep

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
FROM_PERCENT = 50
TO_PERCENT = 95
REFERENCES = 8
BLOCK_VALUES = 8_000_000  # components of rows, and of anchors, that a task holds
EXACT = 2.0**53  # below it, sums of products of doubles are exact
LARGEST = 2.0**62  # below it, every score fits in a long and every component in an int
SLACK = 4e-6  # more than what rounding can change in the cosine of a stored angle


def hard_negatives(vectors: DataFrame, anchors: str, scale: int = SCALE, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = (FROM_PERCENT, TO_PERCENT)) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id (long, unique), label and embedding (array of numbers);
    other columns are ignored.  ``anchors`` is a condition on vec_id.  Components
    become whole numbers, floor(scale * x), and a score is the inner product with the
    anchor; higher ones come first, ties by smaller vec_id.  An anchor's positives are
    the first ``positives`` other rows of its label, and a positive's negatives the
    first ``negatives`` rows of other labels whose score lies in ``window``, given in
    per cent of the positive's score.

    Rows with a null label, vector or component, or with a component that isn't
    finite, take no part, nor do those whose squared norm reaches 2**62 after scaling.
    Where two vectors differ in length, missing components count as zero.  An anchor
    without positives, and a positive without negatives, has no rows.
    """
    spark = vectors.sparkSession
    rows = keep(spark, _with_angles(vectors, scale), "vectors")
    asked = rows.where(anchors)
    n, width, n_asked = rows.agg(F.count("*"), F.max(F.size("vector")), F.count_if(F.expr(anchors))).first()
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n * (width or 0) // BLOCK_VALUES))
    parts = max(1, -(-n_asked * (width or 0) // BLOCK_VALUES))
    every = lambda k: F.explode(F.sequence(F.lit(0), F.lit(k - 1)))
    own = lambda k: F.pmod(F.xxhash64("vec_id"), F.lit(k)).cast("int")
    held = rows.withColumn("block", own(blocks)).withColumn("part", every(parts)).groupBy("block", "part")

    def search(queries: DataFrame, find, schema: str) -> DataFrame:
        sent = queries.withColumn("part", own(parts)).withColumn("block", every(blocks))
        sent = sent.toDF(*sent.columns)  # columns of their own, since both sides come from the same table
        return sent.groupBy("block", "part").cogroup(held).applyInArrow(lambda q, r: find(_Block.of(q, width), _Block.of(r, width), q), schema)

    def best(found: DataFrame, k: int, *key: str) -> DataFrame:
        order = Window.partitionBy(*key).orderBy(F.desc("score"), "other_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = best(search(asked, lambda q, r, _: _positives(q, r, positives), "anchor_id long, other_id long, score long"), positives, "anchor_id")
    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("other_id").alias("ids"), F.collect_list("score").alias("scores"))
    found = search(asked.join(wanted, "vec_id"), lambda q, r, t: _negatives(q, r, t, negatives, window), "anchor_id long, positive_id long, positive_score long, other_id long, score long")
    return best(found, negatives, "anchor_id", "positive_id").select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _with_angles(vectors: DataFrame, scale: int) -> DataFrame:
    """The usable rows in whole numbers, with their norm and their angles to the references.

    The references are a few rows chosen by a hash of their id.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))  # NaN is above infinity
    whole = vectors.where(F.col("label").isNotNull() & finite).select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    fits = whole.where(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")) < LARGEST)
    usable = fits.select("vec_id", "label", F.col("vector").cast("array<int>").alias("vector"))
    chosen = usable.where(F.exists("vector", lambda x: x != 0)).orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCES).collect()
    references = [np.array(r.vector, float) / np.linalg.norm(r.vector) for r in chosen]

    def angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"), max([len(r) for r in references], default=0))
            norm = np.linalg.norm(x, axis=1)
            cosine = np.stack([x[:, :len(r)] @ r for r in references], 1) / np.maximum(norm, 1)[:, None] if references else np.zeros((len(x), 0))
            found = np.arccos(np.clip(cosine, -1, 1)).astype(np.float32)
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(references), found.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(norm), lists], [*batch.schema.names, "norm", "angles"])

    label = dict(usable.dtypes)["label"]
    return usable.mapInArrow(angles, f"vec_id long, label {label}, vector array<int>, norm double, angles array<float>")


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Lists as rows of at least ``width`` doubles, shorter ones filled up with zeros."""
    sizes = np.diff(np.asarray(lists.offsets))
    out = np.zeros((len(lists), max(width, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


@dataclass
class _Block:
    """The vectors of one task, ordered by label."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray  # one row for each reference

    @classmethod
    def of(cls, table: pa.Table, width: int) -> _Block:
        table = table.combine_chunks()
        lists = lambda c, w: _matrix(table[c].combine_chunks() if table.num_rows else pa.array([], table[c].type), w)
        return cls(table["vec_id"].to_numpy(), table["label"].to_numpy(), lists("vector", width), table["norm"].to_numpy(), np.ascontiguousarray(lists("angles", 0).T))

    def bounds(self, other: _Block, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that each vector can have with vector i of ``other``."""
        size = self.norms * other.norms[i]
        if not len(self.angles):
            return -size, size
        apart = np.abs(self.angles - other.angles[:, i, None]).max(0)
        together = self.angles + other.angles[:, i, None]
        most = np.minimum(together, 2 * np.pi - together).min(0)
        slack = SLACK * size + 1
        return size * np.cos(most) - slack, size * np.cos(apart) + slack

    def scores(self, other: _Block, i: int, at: np.ndarray) -> np.ndarray:
        """The exact scores of the vectors ``at`` with vector i of ``other``."""
        if not len(at):
            return np.zeros(0, np.int64)
        if self.norms[at].max() * other.norms[i] < EXACT / 2:
            return (self.vectors[at] @ other.vectors[i]).astype(np.int64)
        return self.vectors[at].astype(np.int64) @ other.vectors[i].astype(np.int64)


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _positives(asked: _Block, rows: _Block, k: int) -> pa.Table:
    """Each anchor's ``k`` best other rows of its label in this block."""
    found = [np.zeros((3, 0), np.int64)]
    for i, anchor in enumerate(asked.ids):
        same = (rows.labels == asked.labels[i]) & (rows.ids != anchor)
        least, greatest = rows.bounds(asked, i)
        floor = -np.partition(-least[same], k - 1)[k - 1] if same.sum() > k else -np.inf  # k rows reach it for certain
        at = np.flatnonzero(same & (greatest >= floor))
        scores = rows.scores(asked, i, at)
        top = _first(scores, rows.ids[at], k)
        found.append(np.stack([np.full(len(top), anchor), rows.ids[at[top]], scores[top]]))
    return pa.table(dict(zip(("anchor_id", "other_id", "score"), np.concatenate(found, 1), strict=True)))


def _negatives(asked: _Block, rows: _Block, queries: pa.Table, k: int, window: tuple[int, int]) -> pa.Table:
    """For each anchor and positive, the ``k`` best rows of other labels in the positive's window."""
    found = [np.zeros((5, 0), np.int64)]
    for i, (ids, limits) in enumerate(zip(queries["ids"].to_pylist(), queries["scores"].to_pylist(), strict=True)):
        lows = [-(-window[0] * s // 100) for s in limits]
        highs = [window[1] * s // 100 for s in limits]
        least, greatest = rows.bounds(asked, i)
        at = np.flatnonzero((greatest >= min(lows)) & (least <= max(highs)) & (rows.labels != asked.labels[i]))
        scores = rows.scores(asked, i, at)
        for positive, limit, low, high in zip(ids, limits, lows, highs, strict=True):
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            top = inside[_first(scores[inside], rows.ids[at[inside]], k)]
            found.append(np.stack([np.full(len(top), x) for x in (asked.ids[i], positive, limit)] + [rows.ids[at[top]], scores[top]]))
    return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "other_id", "score"), np.concatenate(found, 1), strict=True)))
