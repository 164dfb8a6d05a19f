"""Repeated byte strings against a search of every window."""

from __future__ import annotations

import hashlib
import random

from deskpulse.llm.repeats import WINDOW, remove_repeats

from .rows import ODD_TEXTS, frame


def brute(rows):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - WINDOW + 1):
            window = raw[i : i + WINDOW]
            if window in seen:
                gone[i : i + WINDOW] = b"\1" * WINDOW
            seen.add(window)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out.append((str(doc_id), len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_equals_search_of_every_window(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdeé", k=4)) for _ in range(300)]
    passages = [" ".join(draw.choices(words, k=k)) for k in (10, 19, 20, 21, 22, 40, 80)]
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)]
    for i in range(100, 260):
        parts = [" ".join(draw.choices(words, k=draw.randint(0, 60))) for _ in range(3)]
        rows.append((i * 17 % 911, draw.choice(["", " "]).join([parts[0], draw.choice(passages), parts[1], draw.choice(passages), parts[2]])))
    rows += [(2000 + i, rows[40 + i % 3][1]) for i in range(9)]
    rows += [(3000 + i, rows[50][1][i : 200 + 7 * i]) for i in range(30)]
    assert sorted((str(r[0]), *r[1:]) for r in remove_repeats(frame(spark, rows)).collect()) == brute(rows)
    rows += [(None, rows[60][1]), (None, rows[60][1]), (5, rows[60][1]), (5, rows[61][1])]
    found = remove_repeats(frame(spark, rows), keep_text=True)
    assert sorted((str(r[0]), *r[1:5]) for r in found.collect()) == brute(rows)
    assert remove_repeats(frame(spark, [])).count() == 0
