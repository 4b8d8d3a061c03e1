"""The keyed timeline: occurrences and commands of a criterion in apply order.

Within a criterion rows apply in ascending ``(ts, side, seq, pos)``: by time,
a command (side 0) before an occurrence (side 1) at the same time, then by
sequence number and position.  Every count in the library is a position in
this order.

Numbering a criterion's rows is a running count.  A plain window partitioned
by criterion would put a hot criterion (one tag in a third of all posts) into
a single task, and so would a window per criterion and time bucket during a
burst.  Numbering is therefore done in two levels:

1. the rows, sorted by ``(criterion, apply order)``, are cut into contiguous
   ranges of similar size (Spark samples the keys and range-partitions them);
   a range is a bucket, and each ``(criterion, bucket)`` group, never larger
   than one range, is numbered by a window;
2. per-bucket totals (a small table: about one row per criterion and range
   it touches) are accumulated over the buckets of each criterion and added
   back.

Exact copies of an occurrence (a message landed twice) are removed first by a
hash ``distinct`` whose partial aggregation runs before its shuffle, so even a
group of copies holding a third of all rows collapses where it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

APPLY_ORDER = ["ots", "side", "seq", "pos"]
TIMELINE_COLUMNS = ["criterion", "ots", "ts", "side", "seq", "pos", "subscriber", "is_add", "effective"]


def occurrence_rows(occurrences: DataFrame) -> DataFrame:
    """Occurrences as timeline rows (side 1).  ``ots`` is the ordering time."""
    ots = F.col("ots") if "ots" in occurrences.columns else F.col("ts")
    return occurrences.select(
        "criterion",
        ots.alias("ots"),
        "ts",
        F.lit(1).alias("side"),
        "seq",
        F.col("pos").cast("int").alias("pos"),
        F.lit(None).cast("string").alias("subscriber"),
        F.lit(None).cast("boolean").alias("is_add"),
        F.lit(None).cast("boolean").alias("effective"),
    )


def command_rows(commands: DataFrame) -> DataFrame:
    """Commands as timeline rows (side 0, pos 0)."""
    ots = F.col("ots") if "ots" in commands.columns else F.col("ts")
    effective = F.col("effective") if "effective" in commands.columns else F.lit(None).cast("boolean")
    return commands.select(
        "criterion",
        ots.alias("ots"),
        "ts",
        F.lit(0).alias("side"),
        "seq",
        F.lit(0).alias("pos"),
        "subscriber",
        "is_add",
        effective.alias("effective"),
    )


def number_within_buckets(rows: DataFrame, ranges: int | None = None) -> DataFrame:
    """First level: de-duplicate, cut into ranges and number rows per bucket.

    Adds ``bucket`` (the index of the row's range; ranges follow the order),
    ``step_in`` (place inside the criterion's part of the bucket) and
    ``occ_in`` (occurrences up to the row there).  ``ranges`` defaults to the
    session's shuffle partitions.  The bucket comes from the range
    partitioning, so this result must be computed once and materialised
    before it is read more than once.
    """
    # A timeline row always has a criterion; declaring it non-null keeps joins
    # from inferring filters on it.
    cols = [F.coalesce(F.col("criterion"), F.lit("")).alias("criterion")] + TIMELINE_COLUMNS[1:]
    distinct = rows.select(*cols).distinct()
    n = int(ranges or rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = distinct.repartitionByRange(n, "criterion", *APPLY_ORDER).withColumn(
        "bucket", F.spark_partition_id().cast("bigint")
    )
    w = Window.partitionBy("criterion", "bucket").orderBy(*APPLY_ORDER)
    return ranged.select(
        *TIMELINE_COLUMNS,
        "bucket",
        F.row_number().over(w).alias("step_in"),
        F.sum("side").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("occ_in"),
    )


def add_bucket_offsets(
    within: DataFrame, initial_counts: DataFrame | None = None, persist=None
) -> tuple[DataFrame, DataFrame]:
    """Second level: add the rows and occurrences of all earlier buckets.

    The per-bucket totals are a small table (one row per criterion and
    bucket, combined map-side); their running sums are joined back on
    ``(criterion, bucket)``.  ``persist``, when given, is applied to that
    table (it feeds both the offsets and the totals).  Returns ``(numbered,
    totals)``.
    """
    per_bucket = within.groupBy("criterion", "bucket").agg(
        F.max("step_in").alias("n_rows"), F.max("occ_in").alias("n_occ")
    )
    if persist is not None:
        per_bucket = persist(per_bucket)
    before = Window.partitionBy("criterion").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "criterion",
        "bucket",
        F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("n_occ").over(before), F.lit(0)).alias("occ_before"),
    )
    if initial_counts is not None:
        offsets = offsets.join(
            initial_counts.select("criterion", F.col("cnt").alias("_cnt0")), "criterion", "left"
        ).select(
            "criterion",
            "bucket",
            "rows_before",
            (F.col("occ_before") + F.coalesce(F.col("_cnt0"), F.lit(0))).alias("occ_before"),
        )
    numbered = within.join(offsets, ["criterion", "bucket"]).select(
        *TIMELINE_COLUMNS,
        (F.col("rows_before") + F.col("step_in")).cast("bigint").alias("step"),
        (F.col("occ_before") + F.col("occ_in")).cast("bigint").alias("cnt"),
    )
    totals = per_bucket.groupBy("criterion").agg(F.sum("n_occ").alias("cnt")).where(F.col("cnt") > 0)
    if initial_counts is not None:
        totals = (
            totals.unionByName(initial_counts.select("criterion", "cnt"))
            .groupBy("criterion")
            .agg(F.sum("cnt").alias("cnt"))
        )
    return numbered, totals.select("criterion", F.col("cnt").cast("bigint").alias("cnt"))


def running_counts(numbered: DataFrame) -> DataFrame:
    """Each occurrence with the criterion's count right after it."""
    return numbered.where(F.col("side") == 1).select("seq", "ts", "pos", "criterion", "cnt")


def criterion_counts(occurrences: DataFrame) -> DataFrame:
    """Total occurrences per criterion.  Partial counts are combined map-side,
    so a hot criterion costs one row per task in the shuffle."""
    return occurrences.groupBy("criterion").agg(F.count(F.lit(1)).alias("cnt"))
