"""Encoding of counts as cells of the keyed statistics store."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column family every statistics cell is written to.
STATS_FAMILY = "stats"

# Text form of a stored count: Statistic{count=N}.
STAT_VALUE_PREFIX = "Statistic{count="
STAT_VALUE_SUFFIX = "}"
STAT_VALUE_PATTERN = r"\AStatistic\{count=(-?[0-9]+)\}\z"


def row_key(subscriber: Column, criterion: Column) -> Column:
    """Subscriber followed directly by the criterion, with no separator.

    Different pairs can share a row key, so a cell is always identified by
    row key, family and qualifier together.
    """
    return F.concat(subscriber, criterion)


def stat_value(cnt: Column) -> Column:
    return F.concat(F.lit(STAT_VALUE_PREFIX), cnt.cast("string"), F.lit(STAT_VALUE_SUFFIX))


def stat_count(value: Column) -> Column:
    """The count stored in a cell value, or null if the text is not a count.

    Digits that do not fit a signed 64-bit integer also give null.
    """
    digits = F.regexp_extract(value, STAT_VALUE_PATTERN, 1)
    return F.when(value.rlike(STAT_VALUE_PATTERN), digits.try_cast("bigint"))
