"""Similarity groups against a comparison of all pairs of texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from deskpulse.llm import jaccard
from deskpulse.llm.components import connected_components
from deskpulse.llm.jaccard import _possible, keep_one_per_group, shingle_sets, similar_groups

from .rows import ODD_TEXTS, frame


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute(rows, size, percent):
    sets = [shingle_set(t, size) for _, t in rows]
    group = list(range(len(rows)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted((str(d), len(sets[i]), str(least.get(find(i)))) for i, (d, _) in enumerate(rows))


@pytest.mark.parametrize(("size", "percent", "bucket", "block"), [(3, 90, 1 << 18, 1 << 10), (5, 80, 500, 4)])
def test_groups_equal_all_pairs(spark, monkeypatch, size, percent, bucket, block):
    # Small values give many buckets of tokens and many blocks of sets.
    monkeypatch.setattr(jaccard, "CHUNK_TOKENS", bucket)
    monkeypatch.setattr(jaccard, "BLOCK_SETS", block)
    draw = random.Random(size)
    vocabulary = ["".join(draw.choices("abcdef", k=3)) for _ in range(400)]
    passage = " ".join(draw.choices(vocabulary, k=25))
    texts = [*ODD_TEXTS]
    for _ in range(40):
        words = draw.choices(vocabulary, k=draw.choice([1, 2, 4, 12, 60, 150, 500]))
        for _ in range(draw.choice([1, 2, 12])):
            changed = list(words)
            for _ in range(draw.randint(0, max(1, len(words) // 25))):
                changed[draw.randrange(len(changed))] = draw.choice(vocabulary)
            texts.append(" ".join([*changed, *([passage] if draw.random() < 0.3 else [])]))
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)] + [(None, texts[40]), (None, "nothing like it"), (3, texts[41]), (3, texts[41])]
    docs = frame(spark, rows)
    found = similar_groups(docs, size, percent).collect()
    expected = brute(rows, size, percent)
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == expected
    assert len({c for *_, c in expected}) < len(expected) - 40
    kept = keep_one_per_group(docs, size, percent)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {None, *(int(d) for d, _, c in expected if d == c != "None")}


def test_versions_that_differ_too_much_are_not_compared(spark):
    draw = random.Random(5)
    base = [f"w{draw.randrange(10**6)}" for _ in range(400)]
    versions = [" ".join(f"new{v}x{i}" if i % 25 == v % 25 else w for i, w in enumerate(base)) for v in range(25)]
    versions.append(versions[0] + " end")
    sets = shingle_sets(frame(spark, enumerate(versions)), 3, 90).withColumnRenamed("n_shingles", "n").withColumn("pos", F.lit(0))
    pairs = sets.alias("x").join(sets.alias("y"), F.col("x.doc_id") < F.col("y.doc_id")).filter(_possible(90))
    assert [tuple(r) for r in pairs.select("x.doc_id", "y.doc_id").collect()] == [(0, 25)]


def test_components_of_a_chain_and_an_empty_table(spark, tmp_path):
    order = random.Random(1).sample(range(60), 60)
    chain = spark.createDataFrame([*zip(order, order[1:40]), (100, 101), (5, 5)], "a long, b long")
    found = {r.node: r.root for r in connected_components(chain, f"{tmp_path}/chain").collect()}
    assert found == {**{i: min(order[:40]) for i in order[:40] if i != min(order[:40])}, 101: 100}
    assert connected_components(chain.limit(0), f"{tmp_path}/none").count() == 0
    assert similar_groups(frame(spark, [])).count() == 0
