"""Shared conversation beginnings against a trie of dictionaries."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from deskpulse.llm.prefix_trie import NODE_COLUMNS, conversation_paths, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, path string"


def brute(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(own):
        h = zlib.crc32(str(conv).encode()) % 4
        path = tuple(own.get(conv - conv % 20, [])[:h] + own[conv][h:])
        ends[path].append(str(conv))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = leaves[path] or 1
        saved[path] += (len(members[path]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        if path:
            children[path[:-1]] += 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    digest = lambda p: hashlib.sha256(",".join(ends[p]).encode()).hexdigest()
    return sorted(
        (min(m), len(p), str(min(members[p[:-1]]) if p else None), len(m), children[p], leaves[p], saved[p], digest(p)) for p, m in members.items()
    )


def result(spark, rows, shard_bytes):
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(5)
    found = prefix_trie(conversation_paths(table), shard_bytes)
    assert tuple(found.columns) == NODE_COLUMNS
    return sorted((r[0], r[1], str(r[2]), *r[3:]) for r in found.collect())


@pytest.mark.parametrize("shard_bytes", [300, 5000, 1 << 20])
def test_equals_a_trie_of_dictionaries(spark, shard_bytes):
    draw = random.Random(5)
    # Made-up turns; few distinct ones, so that conversations share beginnings.
    said = ["hello there", "a b\tc", "", None, "x", "été 世界", "long " * 900]
    rows = []
    for conv in range(400):
        if conv % 60 == 20:
            continue  # a family without its first conversation
        size = draw.choice([0, 1, 1, 2, 3, 5, 40 if conv % 50 == 7 else 4])
        turns = [(draw.choice(["user", "model", None]), draw.choice(said)) for _ in range(size)] or [("user", "hello there")]
        rows += [(conv, None if draw.random() < 0.05 else n, *turn) for n, turn in enumerate(turns)]
    rows += rows[30:40]
    # One conversation is repeated under very many ids.
    rows += [(1000 + conv, n, "user", text) for conv in range(1300) for n, text in enumerate(["same opening", "same question here"] * 2)]
    assert result(spark, rows, shard_bytes) == brute(rows)


def test_an_empty_table_has_no_nodes(spark):
    assert result(spark, [], 1000) == []
    assert result(spark, [(4, 1, None, None)], 1000) == brute([(4, 1, None, None)])
