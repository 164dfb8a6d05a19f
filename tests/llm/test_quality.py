"""The quality classifier on held-out documents and odd rows."""

from __future__ import annotations

import random

from deskpulse.llm.quality import fit_quality, keep_good, score_quality

from .rows import ODD_TEXTS, frame


def test_held_out_grades_and_odd_rows(spark):
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    rows, grades = [], []
    for i in range(900):
        words = [word() for _ in range(draw.randint(20, 200))]
        grade = draw.choice([0, 1, 2, 2, 2])
        if grade == 0:
            words = [w + "##" for w in words]
        if grade == 1:  # made-up insults
            words[3:3] = ["dolt", word(), "oaf,"]
        rows.append((i, " ".join(words)))
        grades.append(grade)
    ratings = spark.createDataFrame([(i, g) for i, g in enumerate(grades[:600])] + [(None, 1), (700, None), (701, 9)], "doc_id long, grade int")
    docs = frame(spark, rows + [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)])
    model = fit_quality(docs, ratings)
    scored = {r.doc_id: r for r in score_quality(docs, model).collect()}
    assert len(scored) == 900 + len(ODD_TEXTS) and all(0 <= r.p_top <= 1 and r.p_top <= r.expected_grade <= 2 for r in scored.values())
    right = [(scored[i].p_top >= 0.7) == (grades[i] == 2) for i in range(600, 900)]
    assert sum(right) / len(right) > 0.95
    kept = keep_good(docs, model)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == {i for i, r in scored.items() if r.p_top >= 0.7}
    unfitted = fit_quality(docs, ratings.limit(0))
    assert score_quality(docs, unfitted).filter("p_top != 0.5").count() == 0
    assert keep_good(frame(spark, []), model).count() == 0


def test_all_documents_are_kept_without_ratings(spark):
    docs = frame(spark, list(enumerate(ODD_TEXTS)))
    for ratings in ([], [(10**6, 2)]):
        model = fit_quality(docs, spark.createDataFrame(ratings, "doc_id long, grade long"))
        assert keep_good(docs, model).count() == len(ODD_TEXTS)
