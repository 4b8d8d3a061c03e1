"""Arrival order: when each input row reaches a running job.

A running job reads every source in its own order: posts by ``seq``, commands
by offset inside each topic partition.  A row that is late (its time is
earlier than that of rows before it in the same source) is only seen after
those rows, so the time at which the job applies it is the latest time seen in
its source up to and including the row.  Ordering the timeline by that
``ots`` instead of by ``ts`` reproduces how a live service interleaves its two
inputs, rather than the time order of the batch results.

The running maximum over a whole source would be one window without a
partition, i.e. one task.  It is computed in two levels instead: a window
inside equal-width blocks of the order column, plus the maximum of all earlier
blocks from a small per-block table.  The block width is derived from the
range of the order column, so there are never more than ``blocks`` blocks
however sparse the sequence numbers are, and the window over the blocks stays
small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtally.sources.commands import PARTITION_BITS

DEFAULT_ARRIVAL_BLOCKS = 1 << 16


def arrival_times(
    rows: DataFrame,
    order_col: str = "seq",
    time_col: str = "ts",
    group: Column | None = None,
    blocks: int = DEFAULT_ARRIVAL_BLOCKS,
) -> DataFrame:
    """``(order_col, ots)``: the latest ``time_col`` among rows of the same
    ``group`` whose ``order_col`` is not greater, one row per ``order_col``.

    Rows equal in ``order_col`` must be copies.  ``group`` (a column of
    ``rows``) splits the source into independently ordered parts, such as topic
    partitions; without it the whole source is one part.  ``order_col`` is
    cut into at most ``blocks`` equal-width blocks (its minimum and maximum
    are read first, one small aggregate).
    """
    lo, hi = rows.agg(F.min(order_col), F.max(order_col)).first()
    lo, hi = (lo or 0), (hi or 0)
    width = max(1, -(-(hi - lo + 1) // max(1, int(blocks))))
    g = (group if group is not None else F.lit(0)).alias("_part")
    base = rows.select(
        g,
        F.col(order_col).alias("_ord"),
        F.col(time_col).alias("_t"),
        F.expr(f"(`{order_col}` - {int(lo)}) div {int(width)}").alias("_block"),
    ).distinct()
    upto = Window.partitionBy("_part", "_block").orderBy("_ord").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = base.select("_part", "_block", "_ord", F.max("_t").over(upto).alias("_upto"))
    # One row per block: small, so its window over the blocks of a part is cheap.
    earlier = Window.partitionBy("_part").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    per_block = (
        base.groupBy("_part", "_block")
        .agg(F.max("_t").alias("_bmax"))
        .select("_part", "_block", F.max("_bmax").over(earlier).alias("_before"))
    )
    return within.join(per_block, ["_part", "_block"]).select(
        F.col("_ord").alias(order_col), F.greatest("_upto", "_before").alias("ots")
    )


def post_arrival(posts: DataFrame, blocks: int = DEFAULT_ARRIVAL_BLOCKS) -> DataFrame:
    """``(seq, ots)`` for every post message, read in ``seq`` order."""
    return arrival_times(posts, "seq", "ts", None, blocks)


def command_arrival(commands: DataFrame, blocks: int = DEFAULT_ARRIVAL_BLOCKS) -> DataFrame:
    """``(seq, ots)`` for every command, read in offset order per topic partition.

    The envelope's ``seq`` packs the offset above the partition number, so the
    partition is its low bits and ``seq`` order inside a partition is offset
    order.
    """
    part = F.col("seq").bitwiseAND(F.lit((1 << PARTITION_BITS) - 1))
    return arrival_times(commands, "seq", "ts", part, blocks)
