"""Packing: every token has one place, sequences have no gaps, and few sequences are used."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from deskpulse.llm.packing import pack_documents, plan_sequences
from deskpulse.llm.tokens import tokenizer_path

from .rows import ODD_TEXTS, frame
from .test_tokens import direct


@pytest.mark.parametrize("typical", [30, 300, 1500, 4000])
def test_plan_places_each_piece_once_and_wastes_little(typical):
    draw = np.random.default_rng(typical)
    lengths = np.clip(draw.lognormal(np.log(typical), 1, 20_000), 1, 4096).astype(int)
    histogram = np.bincount(lengths, minlength=4097)
    runs = plan_sequences(histogram)
    sequences = defaultdict(list)
    numbers = defaultdict(list)
    for length, first, count, sequence, offset in runs.tolist():
        for i in range(count):
            sequences[sequence + i].append((offset, length))
            numbers[length].append(first + i)
    assert all(sorted(n) == list(range(histogram[length])) for length, n in numbers.items())
    assert sum(map(len, numbers.values())) == len(lengths)
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 4096
    big = (lengths > 2048).sum()
    assert len(sequences) <= 1.01 * max(big, lengths.sum() / 4096) + 1 or typical == 4000


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_documents_can_be_rebuilt_from_their_pieces(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id"), (5, "one"), (5, "one")]
    found = pack_documents(frame(spark, rows), tokenizer_path("word_bpe_49k.json"), 1, capacity=64, keep_ids=True).collect()
    expected = sorted(str([i, *ids, 1]) for (i, _), ids in zip(rows, direct("word_bpe_49k.json", [t for _, t in rows])))
    texts = defaultdict(list)
    for r in sorted(found, key=lambda r: r.piece):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.start == 64 * r.piece
        texts[r.doc_id].append(ids)
    rebuilt = [str([i, *sum(p, [])]) for i, p in texts.items() if i != 5]
    assert sorted(rebuilt) == [x for x in expected if not x.startswith("[5,")]
    places = defaultdict(list)
    for r in found:
        places[r.sequence_id].append((r.offset, r.length))
    for p in places.values():
        p.sort()
        assert [o for o, _ in p] == [0, *np.cumsum([n for _, n in p])[:-1]] and sum(n for _, n in p) <= 64
    assert pack_documents(frame(spark, []), tokenizer_path("word_bpe_49k.json"), 1).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_ids_do_not_pass_through_python_again(spark, capsys):
    packed = pack_documents(frame(spark, [(1, "one two"), (2, None)]), tokenizer_path("word_bpe_49k.json"), 1, keep_ids=True)
    packed.explain()
    plan = capsys.readouterr().out
    calls = [line for line in plan.splitlines() if "locate(" in line and "Project" not in line]
    assert len(calls) == 1 and "MapInArrow" not in plan
    assert packed.dtypes[-3:] == [("ids", "binary"), ("sequence_id", "bigint"), ("offset", "bigint")]
