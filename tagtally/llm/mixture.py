"""Mixes the sources of a corpus to target weights, by capped water-filling.

Every source is offered words in proportion to its weight.  A source stops at a
maximum number of passes over its own words; what it can't take is shared again
among the others by weight, until no source is above its maximum.  A target of
2.4 passes then means two whole passes, and a third over a seeded random part of
the source's documents.

Everything is DataFrame work: sums by source, and running sums over narrow rows
that are cut into many random slices a source, so that a source with a third of
all documents is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtally.llm.storage import keep

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_PASSES = 3
SEED = 17
SLICES = 1024  # random parts of a source over which its running sum is cut


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_passes: int = MAX_PASSES, share: float = 1.0, seed: int = SEED) -> DataFrame:
    """Rows (doc_id, source, size, source_size, target, taken), one for each document.

    ``docs`` has doc_id (unique), text and source.  ``size`` is the text's number
    of words.  Sources in code-point order, null last, take the ``weights`` in
    turn, and together receive ``share`` times all words.  ``target`` is what the
    document's source receives and ``taken`` what the mix takes of the document:
    whole passes, and of one document in each source a part, which brings the
    source to its target exactly.  ``taken`` never exceeds ``max_passes`` times
    ``size``, and depends on nothing but the rows and ``seed``.

    A null or blank text has size 0 and is taken 0 times.  An empty table gives
    an empty table.
    """
    spark = docs.sparkSession
    order = F.xxhash64("doc_id", F.lit(seed))
    sized = keep(spark, docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), order.alias("order")), "sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_passes, share)

    part = F.pmod("order", F.lit(SLICES)).alias("part")
    sums = sized.groupBy("source", part).agg(F.sum("size").alias("words"))
    earlier = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sums.select(F.col("source").alias("s"), F.col("part").alias("p"), earlier.alias("start"))
    plan = starts.join(sources.withColumnRenamed("source", "z"), F.col("s").eqNullSafe(F.col("z"))).drop("z")
    within = F.sum("size").over(Window.partitionBy("source", "part").orderBy("order", "doc_id")) - F.col("size")
    placed = sized.select("*", part).withColumn("within", within)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - passes * F.col("source_size")).cast("long")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start") - F.col("within")))
    return placed.join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))).select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_passes: int, share: float) -> DataFrame:
    """Adds to rows (source, source_size) the words that each source receives."""
    spark = sizes.sparkSession
    # Number the sources without one task that sorts them all.
    ranges = keep(spark, sizes.repartitionByRange(F.col("source").asc_nulls_last()).withColumn("range", F.spark_partition_id()), "sources")
    before = F.sum("count").over(Window.orderBy("range")) - F.col("count")  # a row for each range
    first = ranges.groupBy("range").count().select("range", before.alias("first"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(F.col("source").asc_nulls_last())) - 1 + F.col("first")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    weighted = keep(spark, ranges.join(first, "range").select("source", "source_size", weight.alias("weight"), (F.col("source_size") * max_passes).alias("most")), "weights")

    total, level, full = None, 0.0, -1
    while True:  # each round fills at least one more source, or ends
        over = F.col("most") <= F.col("weight") * level
        s = weighted.agg(F.sum("source_size").alias("all"), F.sum(F.when(over, F.col("most"))).alias("held"), F.sum(F.when(~over, F.col("weight"))).alias("open"), F.count(F.when(over, 1)).alias("full")).first()
        total = share * (s["all"] or 0)
        if s["full"] == full or not s["open"]:
            break
        level, full = (total - (s["held"] or 0)) / s["open"], s["full"]
    return weighted.select("source", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * level).alias("target"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents as the mix takes them: a row for each pass, with the columns of ``docs``.

    Options are those of ``mix_sources``.  The one document of a source that is
    taken in part keeps its first words.  Documents without words are kept once,
    since they have nothing to weigh.
    """
    mix = mix_sources(docs, **options).select(F.col("doc_id").alias("mixed_id"), F.col("size").alias("mixed_size"), F.col("taken").alias("mixed_taken"))
    rows = docs.join(mix, F.col("doc_id") == F.col("mixed_id"))
    passes = F.when(F.col("mixed_size") == 0, 1).otherwise(F.ceil(F.col("mixed_taken") / F.col("mixed_size"))).cast("int")
    each = rows.where(passes > 0).withColumn("mixed_pass", F.explode(F.sequence(F.lit(1), passes)))
    left = F.col("mixed_taken") - (F.col("mixed_pass") - 1) * F.col("mixed_size")
    part = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), left.cast("int")), " ")
    return each.withColumn("text", F.when(left < F.col("mixed_size"), part).otherwise(F.col("text"))).select(docs.columns)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of the folder's documents to the default weights takes of each."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "size", "source_size", "target", "taken")
