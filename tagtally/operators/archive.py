"""Archives of messages: without deleted posts, and with one message for each post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.functions.posts import id_text
from tagtally.operators.posts import decode_posts


def message_ids(messages: DataFrame) -> DataFrame:
    """Each message as (seq, post_id, deleted): its own id, and the one that it, as a delete notice, names."""
    notice = F.when(F.col("reason").isNull() & F.col("value").contains("delete"), id_text(F.col("value"), "$.delete.status"))
    return decode_posts(messages).select("seq", "post_id", notice.alias("deleted"))


def remaining_messages(messages: DataFrame, ids: DataFrame) -> DataFrame:
    """One row for each message whose post no notice names.

    ``ids`` is ``message_ids``, written as a table.  It tells which messages are
    deleted or landed twice; where these are few they are sent to the archive's
    files, and only copies of a message are shuffled.
    """
    named = ids.where("deleted IS NOT NULL").select(F.col("deleted").alias("post_id"), F.lit(True).alias("gone")).distinct()
    seen = ids.join(named, "post_id", "left").groupBy("seq").agg(F.coalesce(F.max("gone"), F.lit(False)).alias("gone"), F.count("*").alias("n"))
    rows = messages.select("seq", "ts", "value")
    others = rows.join(seen.where("gone OR n > 1").select("seq"), "seq", "left_anti")
    copies = rows.join(seen.where("NOT gone AND n > 1").select("seq"), "seq", "left_semi").dropDuplicates(["seq"])
    return others.unionByName(copies)


def merged_posts(landed: DataFrame, topic: DataFrame) -> DataFrame:
    """One row for each post that either collector received: its earliest message, and how many it had.

    Both inputs have one row for each message (seq, ts, value).  Messages without a
    post's id, delete notices among them, are left out.
    """
    named = lambda messages, collector: decode_posts(messages).where("reason IS NULL AND post_id IS NOT NULL").select("post_id", F.struct("ts", F.lit(collector).alias("collector"), "seq", "value").alias("m"))
    posts = named(landed, "landed").unionByName(named(topic, "topic"))
    first = posts.groupBy("post_id").agg(F.min("m").alias("m"), F.count("*").alias("messages"))
    return first.select("post_id", "m.collector", "m.seq", "m.ts", "m.value", "messages")
