"""The whole pipeline on a small table: what must go goes, and all else is packed."""

from __future__ import annotations

import os
import random

import pytest

from .rows import ODD_TEXTS, frame

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_each_decision_takes_effect(spark, tmp_path):
    import corpus_pipeline

    draw = random.Random(2)
    text = lambda n: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))
    clean = [text(80) for _ in range(300)]
    poor = [" ".join(w + "##" for w in text(60).split()) for _ in range(100)]
    item = text(20)
    rows = [*enumerate(clean), *((1000 + i, t) for i, t in enumerate(poor)), (2000, clean[0]), (2001, clean[1] + " end"), (2002, f"{clean[2][:40]} {text(50)} {item}")]
    rows += [(3000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, int(i < 1000), 0) for i, _ in rows[:350]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert kept & set(range(3000)) == set(range(300))
