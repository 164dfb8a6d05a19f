"""Documents that the tests build, odd ones included."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tokens string, score double"


def frame(spark, rows, parts=3):
    """Rows of (doc_id, text); the other columns vary, and two clash with result names."""
    full = [(i, t, ("en", "fr", None)[n % 3], ("a", "b", None, "b")[n % 4], None if t is None else len(t), "x", None) for n, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA).repartition(parts)


ODD_TEXTS = [
    None, "", " ", "  ", "\n", "one", "a  b   c\n\n d ", "x   y  z", "It's the end.\tIsn't it?  ", "été 世界 \U0001f600!!",
    "<|endoftext|> as text <|endoftext|>", "12 3456  7.5% of $9", "word " * 5000, "no_spaces" * 3000, "tail ", " lead", "a\r\n b\x0b c\x1c d", "one",
]
