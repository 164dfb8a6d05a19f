"""Personal data: base spans against plain patterns over whole texts, and added spans."""

from __future__ import annotations

import hashlib
import random
import time

import numpy as np

from deskpulse.llm.boosting import fit_trees, threshold_for_precision
from deskpulse.llm.redaction import BASE, KINDS, _valid, base_spans, candidates, find_personal_data, fit_spans, passes_luhn, redact_documents, rewritten

from .rows import ODD_TEXTS, frame

# Made-up personal data for the tests.
PIECES = [
    "ann.b@mail.example.com", "x@y", "a@b.c@d.e", "10.0.0.255", "1.2.3.4.5.6.7.8", "300.1.1.1", "4111 1111 1111 1111", "4111111111111112",
    "+1 (555) 010-0199", "+44 20 7946 0958 12345678", "12", "-", ".", " ", "und", "+", "7 8", "é@ü.de", "0000.0.0.1",
]


def plain(text):
    found = [(m.start(), k, m.end()) for k, kind in enumerate(KINDS) for m in BASE[kind].finditer(text) if _valid(kind, m[0])]
    return sorted(found)


def test_base_spans_equal_plain_search():
    draw = random.Random(5)
    for _ in range(3000):
        text = draw.choice(["", " "]).join(draw.choices(PIECES, k=draw.randint(1, 9)))
        assert base_spans(text) == plain(text), text


def test_long_runs_are_read_once():
    # Made-up texts of about a megabyte without spaces; reading a run again from each place would take minutes.
    for text in ("a" * 10**6 + "@", "7" * 10**6 + "...", "1.1.1" * 200_000, "x@" * 500_000, "a@b." * 250_000, "+1" + "-" * 10**6):
        begin = time.process_time()
        base_spans(text)
        candidates(text)
        assert time.process_time() - begin < 6, text[:9]
    assert base_spans("a" * 10**6 + "@b.c") == [(0, 0, 10**6 + 4)]


def test_random_characters_equal_plain_search():
    draw = random.Random(6)
    for _ in range(20_000):
        text = "".join(draw.choices("a1.@-+ 20(", k=draw.randint(1, 24)))
        assert base_spans(text) == plain(text), text


def test_query_columns_and_redaction(spark):
    texts = [*ODD_TEXTS, *(f"word {p} word {q}" for p in PIECES for q in PIECES)]
    docs = frame(spark, [(i, t) for i, t in enumerate(texts)] + [(None, "10.0.0.1"), (3, "again 10.0.0.1")])
    model = fit_spans(docs)
    for row in find_personal_data(docs, model).filter("doc_id IS NOT NULL AND doc_id != 3").collect():
        base = plain(texts[row.doc_id] or "")
        listed = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in base)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == n for _, k, _ in base) for n in range(4)]
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(","))
    cleaned = redact_documents(docs, model)
    assert cleaned.schema == docs.schema and cleaned.count() == docs.count()
    assert cleaned.filter("doc_id IS NULL").first().text == "[IP]"
    assert cleaned.filter("text LIKE '%10.0.0.255%' OR text LIKE '%ann.b@%'").count() == 0
    empty = frame(spark, [])
    assert find_personal_data(empty, fit_spans(empty)).count() == 0


def test_wider_forms_are_found_and_look_alikes_left(spark):
    draw = random.Random(8)
    number = lambda n: "".join(draw.choices("0123456789", k=n))
    # Made-up personal data for the test, and numbers that are none.
    def card(right=True):
        digits = "4" + number(14)
        return next(digits + c for c in "0123456789" if passes_luhn(digits + c) == right)

    make = {
        "email": lambda: f"{draw.choice(['ann', 'bo.li', 'kim'])}{number(2)}@mail{number(1)}.example",
        "ip": lambda: ".".join(str(draw.randrange(256)) for _ in range(4)),
        "card": card,
        "phone": lambda: f"+{draw.randint(10, 99)} {number(3)} {number(3)}-{number(4)}",
    }
    text = lambda found: f"{draw.choice(['so', 'then', 'and'])} came {found} to us"
    train = [text(make[k]()) for k in KINDS for _ in range(150)] + [text(card(False)) for _ in range(300)]
    model = fit_spans(frame(spark, list(enumerate(train))))
    for kind in KINDS:
        texts = [text(form) for _ in range(30) for form in rewritten(kind, make[kind]())]
        touched = [bool((base := base_spans(t)) or model.more_spans(t, base)) for t in texts]
        assert np.mean(touched) > 0.9, kind
    left = [text(card(False)) for _ in range(200)]
    assert np.mean([bool(model.more_spans(t, base_spans(t))) for t in left]) < 0.02


def test_trees_learn_an_interaction_and_keep_precision():
    draw = np.random.default_rng(2)
    x = draw.integers(0, 5, (6000, 4)).astype(float)
    y = ((x[:, 0] > 2) == (x[:, 1] > 1)).astype(float)
    score = fit_trees(x[:4000], y[:4000]).score(x[4000:])
    assert ((score > 0) == y[4000:]).mean() > 0.97
    least = threshold_for_precision(score, y[4000:], 0.98)
    assert y[4000:][score >= least].mean() >= 0.98
    assert threshold_for_precision(np.zeros(4), np.zeros(4), 0.9) == np.inf
