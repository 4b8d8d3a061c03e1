"""Audits how far the word use of each source departs from the others and from its language.

The vocabulary is found first, with one count a document.  Its sorted terms are
built into minimal acyclic transducers of bounded size, which number them in
order.  The text is then streamed through the transducers to count the kept terms
of each source, so that only numbers are summed, and the numbers decide ties.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtally.llm.storage import keep
from tagtally.llm.transducer import Transducer
from tagtally.llm.words import text_bytes

LEAST_DOCUMENTS = 3
LISTED_TERMS = 200
ONE = 1_000_000_000  # the whole of a distribution
TERMS = 50_000  # in one transducer
SCORED = 4096  # terms that a task compares between all sources of a language
TASKS = 8  # whose counts one task looks up together
DOCUMENTS = 2000  # split into terms at a time

_IS_TERM = np.zeros(256, bool)
_IS_TERM[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

PARTS = "first binary, terms array<string>, edges array<long>, targets array<int>, skips array<int>, final array<boolean>"
SENT = "first binary, task int, lang string, source string, terms array<binary>, n array<long>"
_SENT = pa.schema([("first", pa.binary()), ("task", pa.int32()), ("lang", pa.string()), ("source", pa.string()), ("terms", pa.list_(pa.binary())), ("n", pa.list_(pa.int64()))])
COUNTED = "lang string, source string, ordinal long, n long"


def divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, listed: int = LISTED_TERMS) -> DataFrame:
    """Rows (lang, source, part, item, value, rank).

    ``docs`` has text, lang and source, null counting as empty; other columns are
    ignored.  Terms are runs of letters and of characters beyond ASCII, A-Z in lower
    case.  A language keeps the terms that ``least`` of its documents have.  A source,
    and the language as a whole, gives each kept term a share of 10**9, with one added
    to every count.  The distance of share p from q is (p - q)**2 / q, rounded down.

    Part ``pair`` has the sum of distances from each other source of the language,
    which is 0 if no term is kept.  Part ``term`` has the ``listed`` terms that the
    source uses most above the language's share.  Ranks start at 1, the largest value
    first and equal ones by item.  A table without rows gives none.
    """
    spark = docs.sparkSession
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    groups = keep(spark, texts.select("lang", "source").distinct(), "groups")
    kept = texts.select("lang", "text").mapInArrow(_document_terms, "lang string, term string, n long").groupBy("lang", "term").agg(F.sum("n").alias("n")).where(f"n >= {least}")
    keys = kept.select(F.concat("lang", F.lit("\0"), "term").alias("key"), "term")  # terms have no NUL
    parts = keep(spark, keys.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(_transducers, PARTS), "transducers")
    sizes = sorted((bytes(r["first"]), r["size"]) for r in parts.select("first", F.size("terms").alias("size")).collect())  # one for TERMS terms
    starts = spark.createDataFrame([(f, sum(n for _, n in sizes[:i])) for i, (f, _) in enumerate(sizes)], "first binary, start long")
    counts = keep(spark, _recount(texts, parts.join(starts, "first"), [f for f, _ in sizes]), "counts")
    task = "lang string, source string, other string, ordinal long, value long"
    found = keep(spark, _source_counts(counts, groups).groupBy("lang", "slice").applyInArrow(lambda t: _distances(t, listed), task), "distances")

    place = lambda order: F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), order))
    sums = found.where("ordinal IS NULL").groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    pairs = groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source <> item").join(sums, ["lang", "source", "item"], "left")
    pairs = pairs.withColumn("value", F.coalesce("value", F.lit(0).cast("long"))).select("lang", "source", F.lit("pair").alias("part"), "item", "value", place("item").alias("rank"))
    top = found.where("ordinal IS NOT NULL").withColumn("rank", place("ordinal")).where(F.col("rank") <= listed)
    names = parts.join(starts, "first").select("start", F.posexplode("terms").alias("i", "item")).select((F.col("start") + F.col("i")).alias("ordinal"), "item")
    return pairs.union(top.join(names, "ordinal").select("lang", "source", F.lit("term"), "item", "value", "rank"))


def _terms(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray, np.ndarray]:
    """The sorted distinct terms of a text column, each occurrence's place among them, and its text."""
    data, bounds = text_bytes(texts)
    data, bounds = data[bounds[0]:bounds[-1]], bounds - bounds[0]
    inside = _IS_TERM[data]
    edge = np.append(inside[:1], inside[1:] & ~inside[:-1])
    ends = np.append(inside[:-1] & ~inside[1:], inside[-1:])
    heads = bounds[:-1][(bounds[:-1] > 0) & (bounds[:-1] < len(data))]
    edge[heads], ends[heads - 1] = inside[heads], inside[heads - 1]
    at = np.flatnonzero(edge)
    offsets = np.append(0, np.cumsum(np.flatnonzero(ends) + 1 - at))
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[inside]])]).dictionary_encode()
    order = pc.array_sort_indices(words.dictionary).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return words.dictionary.take(pa.array(order)), rank[words.indices.to_numpy()], np.searchsorted(bounds, at, "right") - 1


def _counted(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers in order and how often each occurs."""
    numbers = np.sort(numbers)
    edges = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1], True][:len(numbers) + 1]) if len(numbers) else np.zeros(1, int)
    return numbers[edges[:-1]], np.diff(edges)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(a, DOCUMENTS) for a in range(0, batch.num_rows, DOCUMENTS))


def _document_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a language each term occurs."""
    for batch in _batches(batches):
        words, code, doc = _terms(batch["text"])
        langs = batch["lang"].dictionary_encode()
        k = max(len(words), 1)
        doc, code = np.divmod(_counted(doc * k + code)[0], k)
        held, n = _counted(langs.indices.to_numpy().astype(np.int64)[doc] * k + code)
        lang, term = np.divmod(held, k)
        yield pa.record_batch({"lang": langs.dictionary.take(pa.array(lang)), "term": words.take(pa.array(term)).cast(pa.large_string()).cast(pa.string()), "n": pa.array(n)})


def _transducers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One transducer for each ``TERMS`` of the sorted keys."""
    held: list[tuple[str, str]] = []

    def built(rows: list[tuple[str, str]]) -> pa.RecordBatch:
        keys = [k.encode() for k, _ in rows]
        t = Transducer.of(keys)
        columns = {"first": keys[0], "terms": [w for _, w in rows], "edges": t.edges, "targets": t.targets, "skips": t.skips, "final": t.final}
        return pa.record_batch({name: pa.array([value]) for name, value in columns.items()})

    for batch in batches:
        held += zip(batch["key"].to_pylist(), batch["term"].to_pylist(), strict=True)
        while len(held) >= TERMS:
            yield built(held[:TERMS])
            del held[:TERMS]
    if held:
        yield built(held)


def _recount(texts: DataFrame, parts: DataFrame, firsts: list[bytes]) -> DataFrame:
    """How often each kept term occurs in each source, by the term's place in the order.

    Each batch of text sends its distinct terms, with their counts, to the transducer
    whose keys they lie between.  A transducer gets the terms of a few map tasks at a
    time.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() // TASKS
        for batch in _batches(batches):
            words, code, doc = _terms(batch["text"])
            sorted_words = words.to_pylist()
            groups: dict[tuple[str, str], int] = {}
            own = np.array([groups.setdefault(g, len(groups)) for g in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True)], np.int64)
            held, n = _counted(own[doc] * len(words) + code)
            rows = []
            for (lang, source), g in groups.items():
                prefix = lang.encode() + b"\0"
                a, b = np.searchsorted(held, (g * len(words), (g + 1) * len(words)))
                mine, times = held[a:b] - g * len(words), n[a:b]
                lower, upper = max(bisect_right(firsts, prefix) - 1, 0), bisect_right(firsts, lang.encode() + b"\1")
                cuts = [0, *(int(np.searchsorted(mine, bisect_left(sorted_words, f[len(prefix):]))) for f in firsts[lower + 1:upper]), len(mine)]
                for first, x, y in zip(firsts[lower:upper], cuts[:-1], cuts[1:], strict=False):
                    if y > x:
                        keys = pc.binary_join_element_wise(pa.scalar(prefix, pa.large_binary()), words.take(pa.array(mine[x:y])), pa.scalar(b"", pa.large_binary()))
                        rows.append((first, task, lang, source, keys.cast(pa.binary()), times[x:y]))
            if rows:
                yield pa.record_batch([_lists(c, t) for c, t in zip(zip(*rows, strict=True), _SENT.types, strict=True)], schema=_SENT)

    def look_up(transducer: pa.Table, sent: pa.Table) -> pa.Table:
        t = Transducer(*(transducer[c][0].values.to_numpy(zero_copy_only=False) for c in ("edges", "targets", "skips", "final")))
        sent = sent.combine_chunks()
        place = t.ordinals(pc.list_flatten(sent["terms"]).combine_chunks().cast(pa.large_binary()))
        row = pc.list_parent_indices(sent["terms"]).to_numpy()[place >= 0]
        n = pc.list_flatten(sent["n"]).to_numpy()[place >= 0]
        found = pa.table({"lang": sent["lang"].take(pa.array(row)), "source": sent["source"].take(pa.array(row)), "ordinal": place[place >= 0] + transducer["start"][0].as_py(), "n": n})
        return found.group_by(["lang", "source", "ordinal"]).aggregate([("n", "sum")]).rename_columns(["lang", "source", "ordinal", "n"])

    sent = keep(texts.sparkSession, texts.mapInArrow(send, SENT), "terms")
    asked = sent.select("first", "task").distinct().join(parts.drop("terms"), "first")
    asked = asked.toDF(*asked.columns)
    found = asked.groupBy("first", "task").cogroup(sent.groupBy("first", "task")).applyInArrow(look_up, COUNTED)
    return found.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))


def _lists(column: tuple, kind: pa.DataType) -> pa.Array:
    if not pa.types.is_list(kind):
        return pa.array(column, kind)
    parts = [pa.array(c, kind.value_type) for c in column]
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, parts)]).astype(np.int32), pa.concat_arrays(parts))


def _source_counts(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """How often each source has each of its terms, by slices of terms, and the sum of all its counts with one added to each.

    A null ordinal, with n = 0, stands for all terms that the source doesn't have.

    ``whole`` marks the language's own counts.
    """
    whole = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("n"))
    every = counts.withColumn("whole", F.lit(False)).unionByName(whole.withColumns({"source": F.lit(""), "whole": F.lit(True)}))
    named = groups.withColumn("whole", F.lit(False)).union(groups.select("lang", F.lit(""), F.lit(True)).distinct())
    total = named.join(every.groupBy("lang", "source", "whole").agg(F.sum("n").alias("total")), ["lang", "source", "whole"], "left")
    total = total.join(whole.groupBy("lang").agg(F.count("*").alias("terms")), "lang").withColumn("total", F.coalesce("total", F.lit(0)) + F.col("terms"))
    slice_ = F.floor(F.col("ordinal") / SCORED).alias("slice")
    others = total.join(whole.select("lang", slice_).distinct(), "lang").select("lang", "slice", "source", "whole", F.lit(None).cast("long").alias("ordinal"), F.lit(0).alias("n"), "total")
    held = every.join(total.drop("terms"), ["lang", "source", "whole"]).select("lang", slice_, "source", "whole", "ordinal", "n", "total")
    return held.union(others)


def _distances(table: pa.Table, listed: int) -> pa.Table:
    """Over one slice of a language's terms: the summed distances between sources, and each source's top terms."""
    base = table.filter(pc.is_null(table["ordinal"])).sort_by([("whole", "ascending"), ("source", "ascending")])
    rows = table.filter(pc.is_valid(table["ordinal"]))

    def shares(of: pa.Table) -> np.ndarray:
        n, total = of["n"].to_numpy(), of["total"].to_numpy()
        if n.max(initial=0) >= 2**63 // ONE - 1:
            n, total = n.astype(object), total.astype(object)  # Python's integers have no limit
        return (1 + ONE * (n + 1) // total).astype(np.int64)

    sources = base["source"].to_pylist()[:-1]  # the last one is the whole language
    whole = rows["whole"].to_numpy()
    ordinal = rows["ordinal"].to_numpy()
    terms = np.unique(ordinal)
    own = pc.index_in(rows["source"], base["source"].combine_chunks()[:-1]).fill_null(-1).to_numpy()
    own = np.where(whole, len(sources), own)
    share = np.repeat(shares(base)[:, None], len(terms), 1)
    has = np.zeros(share.shape, bool)
    at = own, np.searchsorted(terms, ordinal)
    share[at], has[at] = shares(rows), True
    found = {"source": [], "other": [], "ordinal": [], "value": []}

    def add(source: str, others: list, ordinals: list, values: np.ndarray) -> None:
        for column, x in zip(found.values(), ([source] * len(values), others, ordinals, values.tolist()), strict=True):
            column += x

    for g, source in enumerate(sources):
        apart = share[g] - share
        far = apart * apart // share
        add(source, sources, [None] * len(sources), far[:-1].sum(1))
        more = np.flatnonzero(has[g] & (apart[-1] > 0))
        top = more[np.argsort(-far[-1, more], kind="stable")[:listed]]  # terms are in order already
        add(source, [None] * len(top), terms[top].tolist(), far[-1, top])
    types = {"source": pa.string(), "other": pa.string(), "ordinal": pa.int64(), "value": pa.int64()}
    lang = pa.array([table["lang"][0].as_py()] * len(found["value"]), pa.string())
    return pa.table({"lang": lang} | {c: pa.array(v, types[c]) for c, v in found.items()})


#: The same rows by SQL over a table ``documents``.
DIVERGENCE_SQL = r"""
WITH texts AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
), words AS (
  SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
), kept AS (
  SELECT lang, term FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 3
), sources AS (
  SELECT DISTINCT lang, source FROM texts
), every AS (
  SELECT lang, source FROM sources UNION ALL SELECT DISTINCT lang, NULL FROM sources
), counts AS (
  SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term)
  GROUP BY GROUPING SETS ((lang, source, term), (lang, term))
), filled AS (
  SELECT e.lang, e.source, k.term, coalesce(c.n, 0) AS n
  FROM every e JOIN kept k ON e.lang = k.lang
  LEFT JOIN counts c ON c.lang = e.lang AND c.source IS NOT DISTINCT FROM e.source AND c.term = k.term
), shares AS (
  SELECT *, CAST(1 + (1000000000 * CAST(n + 1 AS HUGEINT)) // (sum(n) OVER g + count(*) OVER g) AS BIGINT) AS p
  FROM filled WINDOW g AS (PARTITION BY lang, source)
), pairs AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source
  GROUP BY ALL
), terms AS (
  SELECT a.lang, a.source, a.term AS item, (a.p - b.p) * (a.p - b.p) // b.p AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND b.source IS NULL
  WHERE a.source IS NOT NULL AND a.n > 0 AND a.p > b.p
), ranked AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(p.value, 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
  UNION ALL SELECT lang, source, 'term', item, value FROM terms
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
  CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM ranked QUALIFY part = 'pair' OR rank <= 200
"""


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The divergence of the sources of the folder's documents."""
    return divergence(spark.read.parquet(f"{folder}/documents.parquet"))
