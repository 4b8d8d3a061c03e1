"""The pipeline's stages take effect on planted documents, and its end holds whole texts."""

import os
import random

import pytest

import corpus_pipeline
from tagtally.llm.packing import VOCABULARY
from tests.llm.rows import DOCS, prose

pytestmark = pytest.mark.skipif(not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), VOCABULARY)), reason="TOKENIZER_DIR has no vocabulary")


def test_stages(spark, tmp_path):
    rng = random.Random(1)
    texts = [prose(rng, 60) + (" blorgface snizzlewit" if i % 5 == 0 else "") for i in range(150)]  # made-up insults
    copy, item = prose(rng, 100), prose(rng, 40)
    texts += [copy, copy, copy + " end", f"{prose(rng, 50)} {item}", None, ""]
    spark.createDataFrame([(i, t, None, f"s{i % 2}", None) for i, t in enumerate(texts)], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.keep(spark, stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == DOCS.names
        kept.append({r.doc_id for r in docs.collect()})
    clean = {i for i in range(150) if i % 5} | set(range(150, 156))
    assert kept[:3] == [clean, clean - {151, 152}, clean - {151, 152, 153}]
    assert kept[3] <= kept[2]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {s.doc_id for r in packed.collect() for s in r.segments} == kept[3]
    assert corpus_pipeline.run(spark, str(tmp_path)).schema == packed.schema
