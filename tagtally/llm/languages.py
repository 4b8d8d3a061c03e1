"""Names the language of each text, and of the stretches of mixed texts.

The script of a word's letters leaves only the languages that are written in it.
Every word is scored for these by its character trigrams, and the Viterbi
algorithm finds the labels of all words that score best together, where each
change of language costs a penalty.  The text's language is the one with most
letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtally.llm.letters import fold, gram_ids, pieces, sample_by_id

UNKNOWN = "und"
BITS = 16
SAMPLE = 4000  # documents that a model is trained on at most, beside the least of each language
LEAST = 50  # documents of each language that it is trained on, where there are as many
PENALTY = 12.0  # nats that a change of language costs
STRETCH = 50_000  # words decoded in one go; longer texts have several such stretches

# First code points of Unicode ranges and their script; what no range names is "other".
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"), (0x0700, "other"),
    (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"), (0x0B00, "other"), (0x0B80, "tamil"), (0x0C00, "telugu"),
    (0x0C80, "kannada"), (0x0D00, "malayalam"), (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"), (0x1000, "myanmar"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x13A0, "other"), (0x1780, "khmer"), (0x1800, "mongolian"), (0x18B0, "other"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"),
    (0xF900, "han"), (0xFB00, "latin"), (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFE00, "other"), (0xFE70, "arabic"), (0xFF00, "latin"), (0xFF66, "kana"),
    (0xFFA0, "other"), (0x20000, "han"), (0x323B0, "other"),
]
NAMES = sorted({s for _, s in SCRIPTS})
STARTS = np.array([c for c, _ in SCRIPTS])
SCRIPT = np.array([NAMES.index(s) for _, s in SCRIPTS])

PREDICTED = "doc_id long, lang_pred string, score double, spans array<struct<first_word: long, words: long, lang: string>>"


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # log probability of each trigram id by language
    written: np.ndarray  # for each script, which languages use it


def train_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit trigram scores to rows (doc_id, text, lang) whose lang isn't null.

    ``sample`` documents are used, chosen by doc_id, and ``LEAST`` of each language,
    so that rare ones are learnt too.  Spark counts their trigrams; the driver gets
    one table of counts for each language and task.
    """
    rows = labelled.where("lang IS NOT NULL").select("doc_id", "lang")
    # Ids fall into parts by their hash; the first by hash are found part by part, then among these.
    order = F.struct(F.xxhash64("doc_id").alias("hash"), "doc_id")
    first = lambda df, *by: df.withColumn("n", F.row_number().over(Window.partitionBy(*by).orderBy("order"))).where(F.col("n") <= LEAST).drop("n")
    each = first(first(rows.select("lang", order.alias("order"), F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(1024)).alias("part")), "lang", "part"), "lang")
    chosen = sample_by_id(rows.select("doc_id"), sample).union(each.select("order.doc_id")).distinct()
    texts = labelled.join(F.broadcast(chosen), "doc_id", "left_semi").select("text", "lang").repartition(4)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for codes, owner in pieces(batch.column("text").to_pylist()):
                letter = np.flatnonzero(codes != 32)
                ids = gram_ids(codes, 3, BITS)[letter - 1]
                script = SCRIPT[np.searchsorted(STARTS, codes[letter], "right") - 1] + (1 << BITS)
                for lang in {langs[i] for i in np.unique(owner)}:
                    own = np.isin(owner[letter], [i for i, x in enumerate(langs) if x == lang])
                    seen = np.bincount(np.concatenate([ids[own], script[own]]), minlength=(1 << BITS) + len(NAMES))
                    totals[lang] = totals.get(lang, 0) + seen
        yield pa.record_batch({"lang": pa.array(totals, pa.string()), "counts": pa.array([c.astype("<i8").tobytes() for c in totals.values()], pa.binary())})

    counts: dict[str, np.ndarray] = {}
    for row in texts.mapInArrow(count, "lang string, counts binary").toLocalIterator():
        counts[row.lang] = counts.get(row.lang, 0) + np.frombuffer(row.counts, "<i8")
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros((len(NAMES), 0), bool))
    table = np.stack([counts[x] for x in languages], 1).astype(float)
    grams, scripts = table[:1 << BITS] + 0.5, table[1 << BITS:]
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32), scripts > 0.01 * scripts.sum(0))


def predict_languages(docs: DataFrame, model: LanguageModel, penalty: float = PENALTY) -> DataFrame:
    """Rows (doc_id, lang_pred, score, spans), one for each document.

    ``docs`` has doc_id and text; other columns are ignored.  ``lang_pred`` is
    the language with most letters (the first by name if two have as many), and
    ``score`` its share of all letters.  ``spans`` lists the stretches of one
    language, counted in words, which here are runs of letters.  Text that is
    null or has no letter is ``und`` with score 0, as is everything if the model
    knows no language.  Letters of a script that no language uses leave all
    languages open.
    """
    names = np.array([*model.languages, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 4000):
                part = batch.slice(a, 4000)
                n = part.num_rows
                letters = np.zeros((n, len(names)), np.int64)
                spans: list[list] = [[] for _ in range(n)]
                if model.languages:
                    scores, sizes, owner = _word_scores(part.column("text").to_pylist(), model)
                    label = _best_labels(scores, owner, penalty)
                    np.add.at(letters, (owner, label), sizes)
                    first = np.searchsorted(owner, owner)
                    edges = np.flatnonzero(np.r_[True, (label[1:] != label[:-1]) | (owner[1:] != owner[:-1]), True]) if len(owner) else [0]
                    for s, e in zip(edges[:-1], edges[1:], strict=True):
                        spans[owner[s]].append({"first_word": int(s - first[s]), "words": int(e - s), "lang": names[label[s]]})
                total = letters.sum(1)
                best = np.where(total > 0, letters.argmax(1), len(names) - 1)
                share = letters.max(1) / np.maximum(total, 1)
                yield pa.record_batch({"doc_id": part.column("doc_id"), "lang_pred": pa.array(names[best], pa.string()), "score": share, "spans": pa.array(spans, pa.list_(pa.struct([("first_word", pa.int64()), ("words", pa.int64()), ("lang", pa.string())])))})

    return docs.select("doc_id", "text").mapInArrow(predict, PREDICTED)


def _word_scores(texts: list[str | None], model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word of the texts: its score by language, its letters and its text."""
    out = []
    for codes, owner in pieces(texts):
        letter = codes != 32
        begin = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
        if len(begin):
            at = np.flatnonzero(letter)
            first = np.searchsorted(at, begin)
            scores = np.add.reduceat(model.scores[gram_ids(codes, 3, BITS)[at - 1]], first, axis=0)
            may = model.written[SCRIPT[np.searchsorted(STARTS, codes[begin], "right") - 1]]
            scores[~may & may.any(1, keepdims=True)] -= 1e4
            out.append((scores, np.diff(np.r_[first, len(at)]), owner[begin]))
    if not out:
        return np.zeros((0, len(model.languages)), np.float32), np.zeros(0, int), np.zeros(0, int)
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _best_labels(scores: np.ndarray, owner: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of all texts' words, all texts advancing one word at a time."""
    n = len(owner)
    place = np.arange(n) - np.searchsorted(owner, owner)
    begin = np.flatnonzero(place % STRETCH == 0)
    length = np.diff(np.r_[begin, n])
    order = np.argsort(-length, kind="stable")
    begin, length = begin[order], length[order]
    active = np.searchsorted(-length, -np.arange(1, length[0] + 1), "right") if n else []
    stay, came = np.zeros(scores.shape, bool), np.zeros(n, np.int32)
    value = np.zeros((len(begin), scores.shape[1]), np.float64)
    for t, m in enumerate(active):
        at, v = begin[:m] + t, value[:m]
        top = v.argmax(1)
        change = v[np.arange(m), top][:, None] - penalty
        stay[at], came[at] = v >= change, top
        value[:m] = np.maximum(v, change) + scores[at]
    label, now = np.zeros(n, np.int64), value.argmax(1)
    for t in range(len(active) - 1, -1, -1):
        at, x = begin[:active[t]] + t, now[:active[t]]
        label[at] = x
        now[:active[t]] = np.where(stay[at, x], x, came[at])
    return label


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the folder's documents, learnt from those outside the held-out fold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = fold("doc_id", 4) == 2
    model = train_languages(docs.where(~held_out).select("doc_id", "text", "lang"))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))
