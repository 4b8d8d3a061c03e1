"""Prepares a folder of documents for training, stage by stage.

Each stage takes what its predecessor kept, written as Parquet, and works on all
of it.  The last one turns the documents into packed token ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagtally.llm.contamination import without_contaminated
from tagtally.llm.mixture import mixed_documents
from tagtally.llm.ngram_join import similar_documents
from tagtally.llm.packing import VOCABULARY, pack_documents
from tagtally.llm.storage import keep
from tagtally.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on the folder's labels, doesn't reject."""
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    rejected = score_toxicity(docs, model).where(f"score >= {THRESHOLD}").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that overlapping word n-grams link: the one of lowest id."""
    groups = similar_documents(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any of the folder's benchmark items."""
    return without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources in their target proportions; a document taken twice is there twice."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packed token ids, by the vocabulary in TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mix", mix),
    ("token_ids", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = keep(spark, stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
