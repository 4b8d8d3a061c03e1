"""The keyed statistics store: latest values, cells, merge and audits.

Counts only rise, so "the last value written wins" equals "the largest value
written wins".  That makes the merge of deliveries into the store an
aggregation that needs no ordering and is idempotent under replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.functions.cells import STATS_FAMILY, row_key, stat_count, stat_value
from tagtally.sources.store import CELL_KEY

CELL_COLUMNS = ["row_key", "family", "qualifier", "value"]


def latest_stats(intervals: DataFrame) -> DataFrame:
    """Last count delivered to each (subscriber, criterion).

    The largest ``last_cnt`` over the pair's spans.  A carried-over span that
    received nothing new in this run delivered nothing and writes nothing.
    """
    delivered = intervals.where(~F.col("carried") | (F.col("last_cnt") > F.col("start_cnt")))
    return delivered.groupBy("subscriber", "criterion").agg(F.max("last_cnt").cast("bigint").alias("cnt"))


def latest_from_deliveries(deliveries: DataFrame) -> DataFrame:
    """The same from delivery rows (a stream's micro-batch, for instance)."""
    return deliveries.groupBy("subscriber", "criterion").agg(F.max("cnt").cast("bigint").alias("cnt"))


def cells_of(latest: DataFrame) -> DataFrame:
    """Store cells for latest values."""
    return latest.select(
        row_key(F.col("subscriber"), F.col("criterion")).alias("row_key"),
        F.lit(STATS_FAMILY).alias("family"),
        F.col("criterion").alias("qualifier"),
        stat_value(F.col("cnt")).alias("value"),
    )


def stat_cells(deliveries: DataFrame) -> DataFrame:
    """The cell each delivery writes."""
    return deliveries.select(
        "criterion",
        "kind",
        "seq",
        "cnt",
        "subscriber",
        row_key(F.col("subscriber"), F.col("criterion")).alias("row_key"),
        F.lit(STATS_FAMILY).alias("family"),
        F.col("criterion").alias("qualifier"),
        stat_value(F.col("cnt")).alias("value"),
    )


def merge_cells(prior: DataFrame, written: DataFrame) -> DataFrame:
    """Upsert: written cells replace prior cells with the same key, whatever
    their old value; every other prior cell stays.  Nothing is deleted."""
    kept = prior.select(*CELL_COLUMNS).join(written.select(*CELL_KEY), CELL_KEY, "left_anti")
    return kept.unionByName(written.select(*CELL_COLUMNS))


def decode_stat_table(stored: DataFrame) -> DataFrame:
    """Stored cells with their count as a number (null when not a count)."""
    return stored.select(
        "row_key", "family", "qualifier", stat_count(F.col("value")).alias("cnt"), "cell_ts"
    )


def store_drift(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Cells whose stored count differs from the recomputed one."""
    computed = latest.select(
        row_key(F.col("subscriber"), F.col("criterion")).alias("row_key"),
        F.lit(STATS_FAMILY).alias("family"),
        F.col("criterion").alias("qualifier"),
        F.col("cnt").alias("computed_cnt"),
        F.lit(True).alias("_c"),
    )
    have = decode_stat_table(stored).select(
        *CELL_KEY, F.col("cnt").alias("stored_cnt"), F.lit(True).alias("_s")
    )
    both = have.join(computed, CELL_KEY, "full_outer")
    status = (
        F.when(F.col("_s").isNull(), F.lit("not_stored"))
        .when(F.col("_c").isNull(), F.lit("not_computed"))
        .when(
            F.col("stored_cnt").isNull() | (F.col("stored_cnt") != F.col("computed_cnt")),
            F.lit("different"),
        )
    )
    return (
        both.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select(*CELL_KEY, "stored_cnt", "computed_cnt", "status")
    )


def row_key_collisions(cells: DataFrame) -> DataFrame:
    """Row keys held by two or more cells."""
    return (
        cells.groupBy("row_key")
        .agg(F.array_sort(F.collect_list("qualifier")).alias("qualifiers"))
        .select("row_key", "qualifiers", F.size("qualifiers").cast("bigint").alias("n_cells"))
        .where(F.col("n_cells") >= 2)
    )


# Stored cells with the count decoded, in DuckDB SQL over a ``stat_table``
# view; a value that is not exactly 'Statistic{count=N}' with N fitting a
# signed 64-bit integer decodes to null.
READ_STAT_TABLE_SQL = """
SELECT
    row_key, family, qualifier,
    CASE WHEN regexp_full_match(value, 'Statistic\\{count=-?[0-9]+\\}')
         THEN TRY_CAST(regexp_extract(value, 'count=(-?[0-9]+)', 1) AS BIGINT)
    END AS cnt,
    cell_ts
FROM stat_table
"""


def current_cells(batches: DataFrame) -> DataFrame:
    """What a reader of the store's batches sees: each cell as its last batch wrote it."""
    return batches.groupBy(*CELL_KEY).agg(F.max_by("value", "batch_id").alias("value"))


def last_settled_batch(batches: DataFrame, later: int = 2) -> int | None:
    """The batch that ``later`` others follow, or the first one if there are fewer."""
    newest = batches.select("batch_id").distinct().orderBy(F.desc("batch_id")).limit(later + 1)
    return newest.agg(F.min("batch_id")).first()[0]


def folded_batches(batches: DataFrame, upto: int | None) -> DataFrame:
    """The batches with those up to ``upto`` folded into one, which has its id; later ones stay as they are."""
    snapshot = current_cells(batches.where(F.col("batch_id") <= upto)).select(F.lit(upto).cast("long").alias("batch_id"), *CELL_COLUMNS)
    return snapshot.unionByName(batches.where(F.col("batch_id") > upto).select("batch_id", *CELL_COLUMNS))


# The batches up to the third-last folded into one, in DuckDB SQL over a ``store_batches`` view.
FOLDED_BATCHES_SQL = """
WITH settled AS (SELECT min(batch_id) AS upto FROM (SELECT DISTINCT batch_id FROM store_batches ORDER BY batch_id DESC LIMIT 3))
SELECT upto AS batch_id, row_key, family, qualifier, arg_max(value, b.batch_id) AS value
FROM store_batches AS b, settled
WHERE b.batch_id <= upto
GROUP BY upto, row_key, family, qualifier
UNION ALL
SELECT batch_id, row_key, family, qualifier, value
FROM store_batches, settled
WHERE batch_id > upto
"""
