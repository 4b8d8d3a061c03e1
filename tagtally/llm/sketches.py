"""Document fingerprints: the k smallest hashes of a text's word shingles.

Such a bottom-k sketch is an array of at most k distinct hashes in rising order.
Sketches of parts merge into the sketch of the whole, and two of them estimate
how alike their texts are, how much of one lies in the other, and how many
different shingles a text has.  All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 128
SHINGLE_WORDS = 5


def words_of(text: Column) -> Column:
    """The text's words, split at spaces and the controls 0x09 to 0x0D."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def sketch(words: Column, k: int = K, n: int = SHINGLE_WORDS) -> Column:
    """The sketch of an array of words, which should be a column of its own.

    Fewer than ``n`` words are one shingle; no words give an empty sketch.
    """
    shingle = lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(n)])
    last = F.greatest(F.size(words) - n, F.lit(0))
    hashes = F.transform(F.sequence(F.lit(0), last), shingle)
    return F.when(F.size(words) == 0, F.array().cast("array<long>")).otherwise(F.slice(F.sort_array(F.array_distinct(hashes)), 1, k))


def merged(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of both texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard likeness of two shingle sets, 0 to 1; two empty ones are alike."""
    both = merged(a, b, k)
    return F.when(F.size(both) == 0, 1.0).otherwise(F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of different shingles; exact below ``k``."""
    filled = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64  # part of the hash range that k hashes take up
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / filled)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated part of a's shingles that b has too, 0 to 1; 0 if a has none."""
    common = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 0.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """The sketch as hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def fingerprint_documents(docs: DataFrame, k: int = K) -> DataFrame:
    """Adds ``words`` (their number), ``sketch`` and ``shingles`` (estimated) to documents.

    ``docs`` has text, where null counts as empty, and may have any other columns
    but these three, which are replaced.
    """
    split = docs.withColumn("words", words_of(F.col("text")))
    return split.withColumn("sketch", sketch(F.col("words"), k)).withColumns({"words": F.size("words"), "shingles": distinct_shingles(F.col("sketch"), k)})
