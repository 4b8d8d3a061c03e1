"""Finds personal data: strict patterns, and look-alikes that boosted trees select.

Strict patterns report e-mail addresses, IP addresses, payment cards with a valid
check digit and international phone numbers.  Generators with high recall then
propose more spans, which may overlap these: numbers written in any grouping, and
addresses spelt out with "at" and "dot".  Boosted trees learn from the corpus how
often a number of some format follows a word that tells what it is, such as "call".
From this follows how likely each number of that format is personal data, with and
without such a word, and the likely ones are reported too.  Numbers that a strict
pattern reports don't take part, so how many there are changes nothing.  Spelt-out
addresses are judged in the same way: a bracketed "at" or a common last part tells
them from prose such as "looked at him. She".

All work on texts and spans is column expressions.  The driver sees one row for
each combination of a few small features, never a text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtally.llm.storage import keep

LOCAL = "[A-Za-z0-9._%+-]"
# \G lets a match begin where the last one ended; otherwise a run of characters is tried from its start only.
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = r"(?<![0-9])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+"
SPELT = r"(?i)(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++[\x20]?(?:\(at\)|\[at\]|\x20at\x20)[\x20]?[A-Za-z0-9-]++[\x20]?(?:\(dot\)|\[dot\]|\x20dot\x20|\.)[\x20]?[A-Za-z]{2,}+"
KINDS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE, "number": NUMBER, "spelt_email": SPELT}
STRICT = ["email", "ip", "card", "phone"]

# Words before a number that tell what it is.
CONTEXT = ["account", "call", "card", "cell", "contact", "fax", "iban", "mobile", "passport", "phone", "ssn", "tel", "telephone"]
# The same for spelt-out addresses: words before them, and last parts of domains.
MAIL = ["address", "contact", "email", "mail", "mailto", "write"]
ENDINGS = ["at", "au", "be", "biz", "br", "ca", "ch", "cn", "com", "cz", "de", "dk", "edu", "es", "eu", "fi", "fr", "gov", "in", "info", "int", "io", "it", "jp", "mil", "net", "nl", "no", "org", "pl", "pt", "ru", "se", "uk", "us"]
FEATURES = {"digits": 20, "groups": 5, "plus": 1, "brackets": 2, "dots": 3, "gap": 1, "dot_word": 1}  # and the most each can be
ROUNDS = 20
PRECISION = 0.8  # of the selected look-alikes of each format, by the estimate of the trees
TOLD, BY_CHANCE = 0.5, 0.001  # how often such a word stands before personal data, and before other things
DOUBT = 2  # look-alikes without such a word that each format is taken to have besides its own
TRUST = 20  # spelt-out addresses that each format with a bracketed "at" is taken to have besides its own


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_check_digit(digits: Column) -> Column:
    """Whether the digits' last one is right by Luhn's rule."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    one = lambda i: F.substring(digits, -i, F.lit(1)).cast("int")
    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.when(i % 2 == 0, doubled(one(i))).otherwise(one(i))), F.lit(0), lambda a, d: a + d)
    return total % 10 == 0


def _is_valid() -> Column:
    """Whether a match of a strict pattern is one of its kind; look-alikes are decided later."""
    digits, n = _digits(F.col("value")), F.length(_digits(F.col("value")))
    part = lambda p: F.ltrim(p, F.lit("0"))
    small = F.forall(F.split("value", r"\."), lambda p: (F.length(part(p)) < 3) | (F.length(part(p)) == 3) & (part(p) <= "255"))
    return F.when(F.col("kind") == "ip", small).when(F.col("kind") == "card", F.when(n.between(12, 19), passes_check_digit(digits)).otherwise(False)).when(F.col("kind") == "phone", n.between(9, 15)).otherwise(True)


def _matches(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, kind, start, end, value, before) of all patterns' matches, in code points."""
    found = []
    for kind, pattern in KINDS.items():
        values = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        gaps = F.transform(F.split("text", pattern, -1), lambda g: F.struct(F.length(g).alias("length"), F.lower(F.regexp_extract(F.right(g, F.lit(24)), r"([A-Za-z]+)[^A-Za-z]*$", 1)).alias("before")))
        found.append(F.when(F.col("text").rlike(pattern), F.struct(F.lit(kind).alias("kind"), F.arrays_zip(values.alias("value"), gaps.alias("gap")).alias("m"))))
    kinds = docs.select("doc_id", F.explode(F.array_compact(F.array(*found))).alias("k")).select("doc_id", "k.kind", F.posexplode("k.m").alias("at", "m"))
    rows = kinds.where("m.value IS NOT NULL").select("doc_id", "kind", "at", "m.value", F.col("m.gap.length").alias("gap"), "m.gap.before")
    end = F.sum(F.col("gap") + F.length("value")).over(Window.partitionBy("doc_id", "kind").orderBy("at"))
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("value")).select("doc_id", "kind", "start", "end", "value", "before")


def _features() -> list[Column]:
    count = lambda chars: F.length("value") - F.length(F.translate("value", chars, ""))
    raw = {"digits": F.length(_digits(F.col("value"))), "groups": F.size(F.split("value", "[^0-9]+")) - 1, "plus": count("+"), "brackets": count("(["), "dots": count("."), "gap": F.col("value").contains(". ").cast("int"), "dot_word": F.lower("value").contains(" dot ").cast("int")}
    return [F.least(raw[f], F.lit(most)).cast("int").alias(f) for f, most in FEATURES.items()]


def _is_told() -> Column:
    """Whether something besides the format tells that a look-alike is personal data."""
    value = F.lower("value")
    bracketed, ending = value.rlike(r"[(\[]at[)\]]"), F.regexp_extract(value, "([a-z]+)$", 1).isin(ENDINGS)
    address = F.when(value.contains(". "), bracketed & ending).otherwise(bracketed | ending & (value.contains(" dot ") | F.col("before").isin(MAIL)))
    return F.when(F.col("kind") == "number", F.col("before").isin(CONTEXT)).otherwise(address)


def boosted_trees(rows: list[tuple[tuple[int, ...], int, int]], rounds: int = ROUNDS, rate: float = 0.5) -> list[tuple[int, int, int, int, list[float]]]:
    """Trees of depth two on rows (features, count, positives) for the log odds.

    A tree is (f, cut, g, other_cut, four values): feature f is compared with cut,
    g with other_cut, and the value of the quarter is added.
    """
    odds, trees = [0.0] * len(rows), []
    splits = [(0, 0)] + [(f, c) for f in range(len(FEATURES)) for c in sorted({x[0][f] for x in rows})[1:]]  # the first parts nothing
    for _ in range(rounds):
        chance = [1 / (1 + math.exp(-o)) for o in odds]
        best = None
        for i, (f, c) in enumerate(splits):
            for g, d in splits[i:]:
                slope, bend = [0.0] * 4, [1.0] * 4
                for (x, n, y), p in zip(rows, chance, strict=True):
                    q = 2 * (x[f] >= c) + (x[g] >= d)
                    slope[q] += y - n * p
                    bend[q] += n * p * (1 - p)
                gain = sum(s * s / b for s, b in zip(slope, bend, strict=True))
                if best is None or gain > best[0]:
                    best = gain, (f, c, g, d, [rate * max(-4.0, min(4.0, s / b)) for s, b in zip(slope, bend, strict=True)])
        if best is None:
            break
        f, c, g, d, v = best[1]
        odds = [o + v[2 * (x[f] >= c) + (x[g] >= d)] for o, (x, _, _) in zip(odds, rows, strict=True)]
        trees.append(best[1])
    return trees


def log_odds(trees: list[tuple]) -> Column:
    """The trees' sum as an expression on the feature columns."""
    names, total = list(FEATURES), F.lit(0.0)
    for f, c, g, d, v in trees:
        a, b = F.col(names[f]) >= c, F.col(names[g]) >= d
        total = total + F.when(a & b, v[3]).when(a, v[2]).when(b, v[1]).otherwise(v[0])
    return total


def least_odds(precision: float) -> tuple[float, float]:
    """The log odds of a telling word from which on look-alikes are reported: with the word, and without it.

    If a format's share p is personal data, g = p * TOLD + (1 - p) * BY_CHANCE of it
    follow a telling word.  Of these p * TOLD / g are personal data, and of the
    others p * (1 - TOLD) / (1 - g).  Both are solved for g at ``precision``.
    """
    apart = precision * (TOLD - BY_CHANCE)
    shares = TOLD * BY_CHANCE / (TOLD - apart), (apart + (1 - TOLD) * BY_CHANCE) / (1 - TOLD + apart)
    return tuple(math.log(g / (1 - g)) for g in shares)


def find_personal_data(docs: DataFrame, precision: float = PRECISION) -> DataFrame:
    """Rows (doc_id, spans), one for each document; spans are structs (start, kind, end).

    ``docs`` has doc_id (unique) and text; other columns are ignored.  Positions
    count code points, end exclusive.  Spans are ordered by start, then by kind
    in the order of ``KINDS``; those of one kind don't overlap.  A null or empty
    text has none.
    """
    spark = docs.sparkSession
    matches = keep(spark, _matches(docs).where(_is_valid()), "personal-data")
    strict = matches.where(F.col("kind").isin(STRICT))
    # A number that ends where a strict match ends is that match, and no look-alike.
    sure = strict.where("kind <> 'email'").select("doc_id", "end").distinct()
    others = matches.where(~F.col("kind").isin(STRICT)).join(sure, ["doc_id", "end"], "left_anti")
    judged = others.select("doc_id", "kind", "start", "end", _is_told().alias("told"), *_features())
    counted = judged.groupBy("kind", *FEATURES).agg(F.count("*").alias("n"), F.count_if("told").alias("y")).collect()  # a row for each combination of small features
    numbers = [(tuple(r[f] for f in FEATURES), r.n + DOUBT, r.y) for r in counted if r.kind == "number"]
    trust = lambda r: TRUST if r.brackets and not r.gap else 0
    spelt = [(tuple(r[f] for f in FEATURES), r.n + DOUBT + trust(r), r.y + trust(r)) for r in counted if r.kind == "spelt_email"]
    odds = F.when(F.col("kind") == "number", log_odds(boosted_trees(sorted(numbers)))).otherwise(log_odds(boosted_trees(sorted(spelt))))
    with_word, without = least_odds(precision)
    chosen = judged.where(odds >= F.when(F.col("told"), with_word).otherwise(without))
    spans = strict.select("doc_id", "kind", "start", "end").unionByName(chosen.select("doc_id", "kind", "start", "end"))
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    each = spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", place.alias("place"), "end", "kind"))).alias("spans"))
    none = F.array().cast("array<struct<start: bigint, place: bigint, end: bigint, kind: string>>")
    found = F.transform(F.coalesce("spans", none), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return docs.select("doc_id").join(each, "doc_id", "left").select("doc_id", found.alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the folder's documents: counts by strict pattern, and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(STRICT))
    return found.select("doc_id", *map(count, STRICT), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
