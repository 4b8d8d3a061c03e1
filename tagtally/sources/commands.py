"""Subscribe and unsubscribe records from a topic.

Records carry Kafka's columns (``key, value, topic, partition, offset,
timestamp, timestampType``), whether they come straight from the topic or from
a table the records were landed in.  Each is reduced to the envelope
``(seq, ts, value)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.schemas import COMMAND_RECORD

# seq packs the offset above the partition number, so seq is unique per record
# and rises with the offset inside a partition.
PARTITION_BITS = 16


def read_command_log(
    spark: SparkSession,
    path: str,
    stream: bool = False,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read landed topic records with the fixed record schema."""
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(COMMAND_RECORD).format(fmt)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_command_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    stream: bool = True,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Read records from the live topic; needs Spark's Kafka connector."""
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if stream and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def command_envelope(records: DataFrame) -> DataFrame:
    """One row per distinct record, as ``(seq, ts, value)``.

    A record read twice (same topic, partition and offset) is one command.
    The value bytes are read as UTF-8, invalid ones as U+FFFD, and kept unchanged; the record key is
    ignored.
    """
    return (
        records.select("topic", "partition", "offset", "timestamp", "value")
        .dropDuplicates(["topic", "partition", "offset"])
        .select(
            (F.col("offset") * F.lit(1 << PARTITION_BITS) + F.col("partition"))
            .cast("bigint")
            .alias("seq"),
            F.col("timestamp").alias("ts"),
            F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
        )
    )


# The command envelope in DuckDB SQL over a ``command_log`` view: one row per
# distinct record, seq packing the offset above 16 bits of partition number.
COMMAND_SOURCE_SQL = """
SELECT DISTINCT
    ("offset" * 65536 + "partition")::BIGINT AS seq,
    "timestamp" AS ts,
    decode("value") AS value
FROM command_log
"""
