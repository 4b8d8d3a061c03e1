"""From landed post messages to criterion occurrences.

Exact copies of a message share ``seq`` and everything else, so removing
copies commutes with every per-message step.  The operators therefore parse
and explode first, right after the scan, and drop copies as late as possible
on the narrowest rows, instead of shuffling the raw JSON.  Every derived row
is a function of ``seq``, so copies are removed with a hash ``distinct`` whose
partial aggregation already runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtally.functions.posts import entity_texts, id_text, malformed_reason, parse_post_json, post_kind, post_of, written_id

HASHTAG_PREFIX = "#"
MENTION_PREFIX = "@"


def _has_key(name: str) -> Column:
    """Whether the message has a top-level key, whose value may be null."""
    keys = F.when(F.col("value").contains(f'"{name}"'), F.json_object_keys("value"))
    return F.col(f"j.{name}").isNotNull() | F.coalesce(F.array_contains(keys, name), F.lit(False))


def _only(decoded: DataFrame, condition: Column, *columns: str) -> DataFrame:
    """The rows that meet ``condition``, without decoding any message again.

    A plain filter on a decoded column would be pushed below the decoding and
    repeat it; one on a generated column can't be.
    """
    kept = F.when(condition, F.array(F.struct(*columns)))
    return decoded.select(F.explode_outer(kept).alias("r")).where(F.col("r").isNotNull()).select("r.*")


def decode_posts(messages: DataFrame) -> DataFrame:
    """Parse each message once and derive everything later steps need.

    Columns: seq, ts, value, reason (null for a valid post), post_id,
    hashtags, mentions, criteria (hashtags then mentions, prefixed), kind.
    The JSON is decoded by one ``from_json`` per message; later filters only
    read the derived columns.  Messages that are already decoded (they carry
    ``reason``, see ``decoded_messages``) are returned unchanged.
    """
    if "reason" in messages.columns:
        return messages
    parsed = messages.select(
        "seq", "ts", "value", parse_post_json(F.col("value")).alias("parsed")
    )
    reason = malformed_reason(F.col("value"), F.col("parsed"))
    tags = entity_texts(F.col("j.entities.hashtags"), "text")
    ments = entity_texts(F.col("j.entities.user_mentions"), "screen_name")
    decoded = parsed.select(
        "seq",
        "ts",
        "value",
        post_of(F.col("parsed")).alias("j"),
        reason.alias("reason"),
    ).select(
        "seq",
        "ts",
        "value",
        "reason",
        F.when(F.col("reason").isNull(), written_id(F.col("value"), F.col("j.id"))).alias("post_id"),
        F.when(F.col("reason").isNull(), tags).alias("hashtags"),
        F.when(F.col("reason").isNull(), ments).alias("mentions"),
        _has_key("delete").alias("_is_delete"),
        _has_key("limit").alias("_is_limit"),
    )
    criteria = F.concat(
        F.transform("hashtags", lambda t: F.concat(F.lit(HASHTAG_PREFIX), t)),
        F.transform("mentions", lambda m: F.concat(F.lit(MENTION_PREFIX), m)),
    )
    return decoded.withColumn("criteria", criteria)


DECODED_COLUMNS = [
    "seq", "ts", "value", "reason", "post_id", "hashtags", "mentions", "_is_delete", "_is_limit", "criteria",
]


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Decoded messages in the narrow form worth materialising: the raw text
    is kept only for malformed messages (the quarantine needs it), so the
    result is about the size of the occurrences, not of the JSON."""
    d = decode_posts(messages)
    return d.select(
        *[F.when(F.col("reason").isNotNull(), F.col("value")).alias("value") if c == "value" else c for c in DECODED_COLUMNS]
    )


def parse_posts(messages: DataFrame) -> DataFrame:
    """Each message as ``(seq, ts, post_id, hashtags, mentions, is_valid)``."""
    return (
        decode_posts(messages)
        .select(
            "seq",
            "ts",
            "post_id",
            "hashtags",
            "mentions",
            F.col("reason").isNull().alias("is_valid"),
        )
        .distinct()
    )


def valid_posts(messages: DataFrame) -> DataFrame:
    """Messages that parse as posts; notices and posts without entities stay."""
    return _only(decode_posts(messages), F.col("reason").isNull(), "seq", "ts", "post_id", "hashtags", "mentions").distinct()


def malformed_posts(messages: DataFrame) -> DataFrame:
    """Quarantine: messages that yield no post, with the reason."""
    return _only(decode_posts(messages), F.col("reason").isNotNull(), "seq", "ts", "value", "reason").distinct()


def _explode(decoded: DataFrame, keys, *carry) -> DataFrame:
    """One row per element of ``keys``.

    The outer form plus a filter on the generated position is used on
    purpose: for a plain ``posexplode`` the optimizer infers a
    ``size(keys) > 0`` filter and pushes it below the projection, which would
    decode every message's JSON once more per use.  A filter on the
    generated column cannot move below the generator, so each message is
    decoded exactly once.
    """
    return decoded.select(
        "seq", "ts", "post_id", *carry, F.posexplode_outer(keys).alias("pos", "criterion")
    ).where(F.col("pos").isNotNull())


def raw_occurrences(messages: DataFrame) -> DataFrame:
    """Occurrences of every message, copies not yet removed.

    ``pos`` counts hashtags first, then mentions.  Invalid messages have null
    lists and explode to nothing.
    """
    return _explode(decode_posts(messages), "criteria").select(
        "seq", "ts", "pos", "post_id", "criterion"
    )


def arriving_occurrences(messages: DataFrame) -> DataFrame:
    """Occurrences on a stream, where copies of a message may arrive much later.

    Messages are decoded first, so that only ids and keys are shuffled to find
    copies and only ids are remembered.
    """
    posts = _only(decode_posts(messages), F.size("criteria") > 0, "seq", "ts", "criteria").dropDuplicates(["seq"])
    return posts.select("seq", "ts", F.posexplode("criteria").alias("pos", "criterion"))


def criterion_occurrences(messages: DataFrame) -> DataFrame:
    """One row per hashtag and mention of each valid post, repeats kept."""
    return raw_occurrences(messages).distinct()


def authored_occurrences(messages: DataFrame) -> DataFrame:
    """As ``criterion_occurrences``, with the id of the message's author."""
    decoded = decode_posts(messages).withColumn("author", id_text(F.col("value"), "$.user"))
    return _explode(decoded, "criteria", "author").select("seq", "ts", "pos", "post_id", "author", "criterion").distinct()


def hashtag_occurrences(messages: DataFrame) -> DataFrame:
    decoded = decode_posts(messages)
    keys = F.transform("hashtags", lambda t: F.concat(F.lit(HASHTAG_PREFIX), t))
    return (
        _explode(decoded, keys)
        .select("seq", "ts", "pos", "post_id", "criterion")
        .distinct()
    )


def mention_occurrences(messages: DataFrame) -> DataFrame:
    decoded = decode_posts(messages)
    keys = F.transform("mentions", lambda m: F.concat(F.lit(MENTION_PREFIX), m))
    return (
        _explode(decoded, keys, F.size("hashtags").alias("_n_tags"))
        .select(
            "seq",
            "ts",
            (F.col("_n_tags") + F.col("pos")).cast("int").alias("pos"),
            "post_id",
            "criterion",
        )
        .distinct()
    )


def _size(arr) -> Column:
    n = F.coalesce(F.size(arr), F.lit(0))
    return F.when(n < 0, F.lit(0)).otherwise(n)


def message_figures(messages: DataFrame) -> DataFrame:
    """Per distinct message, from one parse: whether it is malformed and how
    many hashtags and mentions it yields."""
    return decode_posts(messages).select(
        "seq",
        F.col("reason").isNotNull().alias("malformed"),
        _size("hashtags").cast("bigint").alias("n_hashtags"),
        _size("mentions").cast("bigint").alias("n_mentions"),
    ).distinct()


def post_intake(messages: DataFrame) -> DataFrame:
    """Per distinct message: its intake kind and the occurrences it yields."""
    decoded = decode_posts(messages)
    n = _size("criteria")
    return decoded.select(
        "seq",
        post_kind(F.col("reason"), F.col("_is_delete"), F.col("_is_limit"), n).alias("kind"),
        n.cast("bigint").alias("occurrences"),
    ).distinct()
