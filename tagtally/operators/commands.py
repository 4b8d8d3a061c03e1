"""From command envelopes to typed subscribe and unsubscribe commands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.functions.commands import command_fields, field, invalid_reason, is_add


def classify_commands(envelope: DataFrame) -> DataFrame:
    """Every command with its fields and, for unreadable ones, a reason."""
    fields = command_fields(F.col("value"))
    return envelope.select(
        "seq",
        "ts",
        "value",
        invalid_reason(F.col("value")).alias("reason"),
        field(fields, 0).alias("subscriber"),
        field(fields, 1).alias("op"),
        field(fields, 2).alias("criterion"),
    )


def parse_commands(envelope: DataFrame, on_error: str = "drop") -> DataFrame:
    """Valid commands as ``(seq, ts, subscriber, op, criterion, is_add)``.

    Fields are taken as written: no trimming or case folding.  With
    ``on_error='fail'`` the first invalid command fails the job instead of
    being dropped.
    """
    classified = classify_commands(envelope)
    if on_error == "fail":
        classified = classified.withColumn(
            "reason",
            F.when(
                F.col("reason").isNotNull(),
                F.raise_error(F.concat(F.lit("invalid command at seq "), F.col("seq").cast("string"))),
            ),
        )
    elif on_error != "drop":
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    return classified.where(F.col("reason").isNull()).select(
        "seq",
        "ts",
        "subscriber",
        "op",
        "criterion",
        is_add(F.col("op")).alias("is_add"),
    )


def command_figures(envelope: DataFrame) -> DataFrame:
    """Every command with whether it is invalid, from one pass."""
    return classify_commands(envelope).select(F.col("reason").isNotNull().alias("invalid"))


def invalid_commands(envelope: DataFrame) -> DataFrame:
    """Quarantine: commands that cannot be read as subscriber, op, criterion."""
    return (
        classify_commands(envelope)
        .where(F.col("reason").isNotNull())
        .select("seq", "ts", "value", "reason")
    )


# Commands with their fields in DuckDB SQL over a ``command_log`` view: split at
# every comma; readable when at least three fields remain after trailing
# empty fields are dropped.
COMMAND_FIELDS_SQL = """
WITH envelope AS (
    SELECT DISTINCT
        ("offset" * 65536 + "partition")::BIGINT AS seq,
        "timestamp" AS ts,
        decode("value") AS value
    FROM command_log
)
SELECT
    seq,
    ts,
    value,
    CASE
        WHEN value IS NULL THEN 'null'
        WHEN len(string_split(regexp_replace(value, ',+\\z', ''), ',')) < 3 THEN 'too_few_fields'
    END AS reason,
    string_split(value, ',')[1] AS subscriber,
    string_split(value, ',')[2] AS op,
    string_split(value, ',')[3] AS criterion
FROM envelope
"""

# Valid commands; only the exact op '-' unsubscribes.
PARSE_COMMANDS_SQL = f"""
SELECT seq, ts, subscriber, op, criterion, op <> '-' AS is_add
FROM ({COMMAND_FIELDS_SQL}) AS c
WHERE reason IS NULL
"""

# Quarantined commands with the reason they cannot be read.
INVALID_COMMANDS_SQL = f"""
SELECT seq, ts, value, reason
FROM ({COMMAND_FIELDS_SQL}) AS c
WHERE reason IS NOT NULL
"""
