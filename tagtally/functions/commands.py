"""Column expressions that read ``subscriber,op,criterion`` command text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only op that unsubscribes; every other op, including '', ' -' and
# 'remove', subscribes.
UNSUBSCRIBE_OP = "-"


def command_fields(value: Column) -> Column:
    """All comma-separated fields, empty ones included.  No quoting, no trimming."""
    return F.split(value, ",", -1)


def field_count(value: Column) -> Column:
    """Number of fields once empty fields at the end are dropped.

    ``\\z`` anchors at the very end of the text, so a trailing CR or LF is a
    field of its own and keeps the commas before it.
    """
    return F.size(F.split(F.regexp_replace(value, r",+\z", ""), ",", -1))


def invalid_reason(value: Column) -> Column:
    """``null``, ``too_few_fields`` or null for a readable command."""
    return F.when(value.isNull(), F.lit("null")).when(
        field_count(value) < 3, F.lit("too_few_fields")
    )


def field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def is_add(op: Column) -> Column:
    return op != F.lit(UNSUBSCRIBE_OP)
