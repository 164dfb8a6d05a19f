"""Text scores: the word model by hand, and the class model on held-out texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from deskpulse.llm.class_model import exchange_classes, score_texts

from .rows import ODD_TEXTS, frame


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_scores_of_all_documents(spark):
    draw = random.Random(9)
    nouns, verbs = ([w + draw.choice("xyz") + str(i) for i in range(30)] for w in ("n", "v"))
    rows = [(i, " ".join(draw.choice(g) for _ in range(draw.randint(5, 90)) for g in (nouns, verbs)) + f" only{i}") for i in range(100, 400)]
    rows += [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "n v"), (2, "twice"), (2, "twice")]
    out = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 10 == 0
    count = Counter(t for i, text in rows if not out(i) for t in tokens(text))
    total = sum(count.values())
    expected = sorted(
        (str(i), out(i), len(ts), sum(count[t] > 0 for t in ts), total, round(sum(math.log10((count[t] + 0.1) / (total + 0.1 * (len(count) + 1))) for t in ts), 6))
        for i, text in rows
        for ts in [tokens(text)]
    )
    found = score_texts(frame(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    held = [r for r in found if r.held_out and r.doc_id and r.doc_id >= 100]
    assert len(held) > 10 and sum(r.score for r in held) > 0.85 * sum(r.base_score for r in held)
    assert all(r.score < 0 for r in found)
    assert score_texts(frame(spark, [])).count() == 0


def test_random_words_are_less_likely_than_ordinary_text(spark):
    draw = random.Random(3)
    known = [f"word{i}" for i in range(200)]
    out = lambda i: zlib.crc32(str(i).encode()) % 10 == 0
    odd = {i for i in range(400) if out(i) and i % 2}  # held-out texts of invented words
    invent = lambda: "".join(draw.choices("bcdfghjklm", k=9))
    rows = [(i, " ".join(invent() if i in odd or draw.random() < 0.06 else draw.choice(known) for _ in range(50))) for i in range(400)]
    mean = {r.doc_id: r.score / r.n_tokens for r in score_texts(frame(spark, rows)).collect() if r.held_out}
    assert odd and max(mean[i] for i in odd) < min(v for i, v in mean.items() if i not in odd)


def test_rarer_words_have_classes_from_their_neighbours(spark):
    draw = random.Random(6)
    # Two kinds of words take turns; most words are none of the thousand most frequent ones.
    kinds = [[f"{k}{i}" for i in range(2500)] for k in "nv"]
    pick = lambda kind: kind[draw.randrange(500) if draw.random() < 0.5 else draw.randrange(500, 2500)]
    rows = [(i, " ".join(pick(kinds[n % 2]) for n in range(100))) for i in range(1000)]
    held = [r for r in score_texts(frame(spark, rows)).collect() if r.held_out]
    gain = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    assert gain > 0.2  # knowing the kind of each word is worth log10(2) = 0.3


def test_exchange_finds_the_two_kinds_of_words():
    draw = np.random.default_rng(1)
    kind = draw.permutation(np.arange(40) % 2)
    bigrams = draw.poisson(np.where(kind[:, None] != kind[None, :], 30, 1)).astype(float)
    found = exchange_classes(bigrams, classes=2, rounds=20)
    assert (found == kind).all() or (found != kind).all()
