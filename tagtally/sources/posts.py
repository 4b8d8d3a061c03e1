"""Landed post messages.

A post source is any table or stream of ``(seq, ts, value)`` rows.  A message
landed twice keeps its ``seq``; a redelivery of the same post gets a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtally.schemas import POST_ENVELOPE
from tagtally.sources.commands import command_envelope

ENVELOPE_COLUMNS = ["seq", "ts", "value"]


def read_posts(
    spark: SparkSession,
    path: str,
    stream: bool = False,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read landed posts with the fixed envelope schema, never inferring it.

    Only the three envelope columns are read, so a Parquet scan prunes every
    other column.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(POST_ENVELOPE).format(fmt)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(*ENVELOPE_COLUMNS)


def post_envelope(raw: DataFrame) -> DataFrame:
    """One row per distinct message: exact copies (same ``seq``) collapse.

    On a stream the set of seen ``seq`` values is kept in checkpointed state,
    so a copy landing in a later micro-batch is still dropped.
    """
    return raw.select(*ENVELOPE_COLUMNS).dropDuplicates(["seq"])


def topic_posts(records: DataFrame) -> DataFrame:
    """Posts that arrive as topic records, as the envelope of landed posts.

    Topic records have one form whatever they carry, so posts are read as
    commands are, stored or as a stream: copies of a record are one message, and
    bytes that are no UTF-8 become U+FFFD.
    """
    return command_envelope(records)
