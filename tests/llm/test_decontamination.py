"""Benchmark search against a comparison of every document with every item."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from deskpulse.llm.decontamination import LEAST_SCORE, LENGTH_WEIGHT, SATURATION, _bare_words, build_index, contaminated, remove_contaminated, search_parts

from .rows import ODD_TEXTS, frame


def test_finds_whole_items_and_leaves_others(spark):
    draw = random.Random(4)
    common = ["the", "of", "and", "is"]
    invent = lambda n: " ".join(draw.choice(common) if draw.random() < 0.4 else "".join(draw.choices("abcdefgh", k=5)) for _ in range(n))
    items = [(i, f"{invent(draw.randint(8, 30))}. {invent(6)}.") for i in range(100)] + [(100, "two words"), (101, None), (102, ""), (None, invent(20)), (3, "one more")]
    rows, expected = [], set()
    for i in range(400):
        parts = [invent(draw.randint(0, 300)), invent(draw.randint(0, 100))]
        if i % 4 == 0:
            item = draw.choice(items[:100])
            parts.insert(1, item[1].upper() if i % 8 else item[1])
            expected.add((i, item[0]))
        if i % 4 == 1:
            parts.insert(1, draw.choice(items[:100])[1][:30])  # only the start of an item
        rows.append((i, "\n".join(parts)))
    rows += [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = frame(spark, rows)
    assert {tuple(r) for r in contaminated(docs, benchmark).collect()} == expected
    kept = {r.doc_id for r in remove_contaminated(docs, benchmark).collect()}
    assert kept == {i for i, _ in rows} - {i for i, _ in expected}
    assert contaminated(frame(spark, []), benchmark).count() == 0
    assert contaminated(docs, benchmark.limit(0)).count() == 0 and remove_contaminated(docs, benchmark.limit(0)).count() == len(rows)


def test_hits_equal_exhaustive_scoring_however_items_are_split(spark):
    draw = random.Random(7)
    vocabulary = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(300)]
    pick = lambda n: [vocabulary[int(len(vocabulary) * draw.random() ** 3)] for _ in range(n)]
    items = [(i, pick(draw.randint(8, 30))) for i in range(90)]
    rows = []
    for i in range(250):
        words = list(draw.choice(items)[1])
        for _ in range(draw.choice([0, 1, 3, 6])):
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
        rows.append((i, pick(draw.randint(0, 90)) + words + pick(draw.randint(0, 60))))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(0, " ".join(items[0][1]))], "item_id long, text string").repartition(5)
    docs = frame(spark, [(i, " ".join(w)) for i, w in rows])
    # BM25 by hand: every passage of two strides against every item, then the same check of the overlap.
    spread = Counter(w for _, words in items for w in set(words))
    mean, stride = sum(len(w) for _, w in items) / len(items), max(len(w) for _, w in items)
    index = build_index([i for i, _ in items], [" ".join(w) for _, w in items])
    expected = set()
    for item, words in items:
        norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * len(words) / mean)
        rarity = lambda w: math.log(1 + (len(items) - spread[w] + 0.5) / (spread[w] + 0.5))
        impact = {w: rarity(w) * n * (SATURATION + 1) / (n + norm) for w, n in Counter(words).items()}
        for doc, text in rows:
            for begin in range(-stride, len(text), stride):
                passage = text[max(0, begin) : begin + 2 * stride]
                if passage and sum(impact.get(w, 0) for w in set(passage)) >= LEAST_SCORE * sum(impact.values()):
                    if index._overlaps(_bare_words(pa.array([" ".join(passage)])).hashes(), item):
                        expected.add((doc, item))
    assert len(expected) > 150
    for size in (1000, 7):
        assert {tuple(r) for r in contaminated(docs, benchmark, size).collect()} == expected


# Invented items, and texts that hold them between other marks or with a changed word.
ITEMS = [
    "Die. Ber enachver als lichgete erachein ßü schau. Keitein schge tzkeit bech erauung.\nErpfsch in ieungber keitau chbeheitä.",
    "Nd thernd thhe erntor hation and, ofheedre thaton at inghe of ersh thon atea nt thes thor is ingin ntstti estionth reheer anthea of anderatates. That tionreen oureer theaention thenanen.",
    "Le trepament la auxelle ré le la, ç du tionon tioneauier, treçpa èle. Oichan aiment anelle leeau réère.",
    "The heatou ononat to to the anor shheed eronnten onnt thin ndonsh, of. Is the was that of.",
]


def found(text):
    return build_index(list(range(len(ITEMS))), ITEMS).search(_bare_words(pa.array([text])))[1].tolist()


@pytest.mark.parametrize("number, before, after", [(0, "Èré%%% ", "%%% eauenre%%%"), (1, "ly.&&& ", "$$$ nd%%%"), (2, "ntly,### ", "&&& haor***"), (3, "", "!! THOUBLEWH!!")])
def test_marks_around_an_item_do_not_hide_it(number, before, after):
    assert found(before + ITEMS[number] + after) == [number]
    assert found(f"so «{ITEMS[number]}», — said") == [number]


def test_one_changed_or_added_word_in_a_short_answer():
    assert found("so " + ITEMS[1].replace("oureer", "other") + " and on") == [1]
    assert found("so " + ITEMS[1].replace("oureer", "two oureer") + " and on") == [1]
    question = ITEMS[1].split(". ")[0]
    assert found(f"so {question}. Nothing of the answer follows here at all") == []


def test_memory_of_a_search_does_not_grow_with_the_batch():
    draw = np.random.default_rng(3)
    words = np.array([f"w{i}" for i in range(3000)])
    # Word numbers near 0 are frequent, as in real texts.
    invent = lambda n: " ".join(words[np.minimum(draw.zipf(1.3, n), 2999)])
    index = build_index(list(range(50)), [invent(40) for _ in range(50)])

    def peak(texts):
        batch = pa.RecordBatch.from_pydict({"text": texts})
        tracemalloc.start()
        for _ in search_parts([batch], index):
            pass
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    texts = [invent(1000) for _ in range(600)]
    assert peak(texts) < 1.5 * peak(texts[:150])
