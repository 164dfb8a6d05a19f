"""Removed phrases against a search of every window of words."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from deskpulse.llm.phrases import PHRASE, occurrences, remove_phrases

from .rows import ODD_TEXTS, frame


def brute(rows):
    split = [(float("-inf") if i is None else i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for doc, words in split:
        for i in range(len(words) - PHRASE + 1):
            key = tuple(words[i : i + PHRASE])
            first[key] = min(doc, first.get(key, doc))
    out = []
    for (doc_id, _), (doc, words) in zip(rows, split):
        gone = set()
        for i in range(len(words) - PHRASE + 1):
            if first[tuple(words[i : i + PHRASE])] < doc:
                gone.update(range(i, i + PHRASE))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((str(doc_id), len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


def test_equals_search_of_every_window(spark):
    draw = random.Random(12)
    words = ["".join(draw.choices("abcdeéA", k=3)) for _ in range(700)]
    passages = [" ".join(draw.choices(words, k=k)) for k in (12, 13, 14, 30, 90)]
    rows = list(enumerate(ODD_TEXTS))
    for i in range(100, 260):
        parts = [" ".join(draw.choices(words, k=draw.randint(0, 60))) for _ in range(3)]
        rows.append((i * 17 % 911, draw.choice(["\n", " "]).join([parts[0], draw.choice(passages), parts[1], draw.choice(passages), parts[2]])))
    rows += [(2000 + i, rows[40 + i % 3][1]) for i in range(9)]
    rows += [(3000 + i, " ".join(rows[50][1].split()[i : 20 + 2 * i])) for i in range(30)]
    rows += [(4000, passages[3].upper()), (4001, f"{passages[3]} {passages[3]}")]
    rows += [(None, rows[60][1]), (None, rows[60][1]), (5, rows[60][1]), (5, rows[61][1])]
    found = remove_phrases(frame(spark, rows, 6), keep_text=True).collect()
    assert sorted((str(r[0]), *r[1:4]) for r in found) == brute(rows)
    assert all(hashlib.sha256(r.kept.encode()).hexdigest() == r.kept_sha256 for r in found)


def test_texts_longer_than_a_chunk_and_an_empty_table(spark):
    draw = random.Random(2)
    long = " ".join(str(draw.randrange(10**9)) for _ in range(260_000))
    rows = [(1, long[1_000_000:1_100_000]), (2, long), (3, "short"), (4, long[-3000:])]
    assert sorted((str(r[0]), *r[1:]) for r in remove_phrases(frame(spark, rows)).collect()) == brute(rows)
    assert remove_phrases(frame(spark, [])).count() == 0


def test_occurrences_with_many_distinct_words():
    hashes = np.random.default_rng(3).integers(0, 2**63, 70_000).astype(np.uint64)
    line = np.concatenate([hashes, hashes[500:600], hashes[:13]])
    place, phrase = occurrences(line, np.arange(0, 69_980))
    assert set(zip(place.tolist(), phrase.tolist())) == {(i, i) for i in range(69_980)} | {(70_000 + i, 500 + i) for i in range(88)} | {(70_100, 0)}
