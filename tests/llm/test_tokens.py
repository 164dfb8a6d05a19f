"""Token counts, token files and packing against direct encoding of each text."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from deskpulse.llm.range_coder import CHECKPOINT_STEPS, LANES, Coder, frequency_table
from deskpulse.llm.token_counts import commit_batch, totals
from deskpulse.llm.token_files import read_token_files, write_token_files
from deskpulse.llm import tokens
from deskpulse.llm.tokens import Encoder, tokenizer_path

from .rows import ODD_TEXTS, frame

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def direct(name, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_whole_text_encoding(name):
    texts = [*ODD_TEXTS, "a line\n", "one \n", "ends here ", "next one", "\u6f22\u5b57 \u00e9t\u00e9 na\u00efve\u00a0x don't", "a <|endoftext|> b", " c"]
    ids, offsets = Encoder(tokenizer_path(name)).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == direct(name, texts)


def test_tokenizer_gets_few_texts_at_once(monkeypatch):
    encoder = Encoder(tokenizer_path("word_bpe_49k.json"))
    tokenizer, given = encoder.tokenizer, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            given.append(len(texts))
            return tokenizer.encode_batch_fast(texts, **options)

    monkeypatch.setattr(encoder, "tokenizer", Watched())
    texts = [f"word{i} \n and  more" for i in range(1000)]
    ids, offsets = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == direct("word_bpe_49k.json", texts)
    assert sum(given) >= 1000 and max(given) <= 16


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_are_joined_and_recurring_ones_stay_known(monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 2000)
    encoder = Encoder(tokenizer_path(name))
    given, encode = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: given.extend(texts) or encode(texts))
    # Made-up texts; some words hold an added token or a part of one.
    for part in range(6):
        texts = [f"It's common {part * 100 + i}a É{part}x{i} b{i * part}\u00e9 <|end <|endoftext|> a<" for i in range(300)] + ["", " ", None]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == direct(name, [t or "" for t in texts])
    assert len(given) < 60
    assert sum(" common" in text for text in given) == 1


def test_coder_round_trip_and_checkpoints():
    draw = np.random.default_rng(1)
    for n in (0, 1, LANES, 3 * CHECKPOINT_STEPS * LANES // 2 + 5):
        ids = np.minimum(draw.geometric(0.02, n), 499).astype(np.uint32)
        coder = Coder(frequency_table(np.bincount(ids, minlength=500)))
        code, states, firsts = coder.encode(ids)
        for point in range(len(states)):
            assert np.array_equal(coder.decode(code, states, firsts, n, point), ids[point * CHECKPOINT_STEPS * LANES :])


def test_token_files_hold_all_documents_in_order(spark, tmp_path):
    rows = [(i, ODD_TEXTS[i % len(ODD_TEXTS)]) for i in range(60, 0, -1)] + [(None, "no id"), (5, "again")]
    write_token_files(frame(spark, rows), f"{tmp_path}/out", tokenizer_path("byte_bpe_50k.json"), 0, f"{tmp_path}/work")
    found = read_token_files(spark, f"{tmp_path}/out").orderBy("start").collect()
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    start, expected = 0, []
    for (doc_id, _), ids in zip(rows, direct("byte_bpe_50k.json", [t for _, t in rows])):
        ids = np.array([*ids, 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in found] == expected


def test_token_files_of_an_empty_table(spark, tmp_path):
    write_token_files(frame(spark, []), f"{tmp_path}/out", tokenizer_path("byte_bpe_50k.json"), 0, f"{tmp_path}/work")
    assert read_token_files(spark, f"{tmp_path}/out").count() == 0


def test_deletes_reach_all_versions_and_stopped_batches_count_nothing(spark, tmp_path):
    file, store = tokenizer_path("byte_bpe_50k.json"), str(tmp_path)
    ids = lambda *i: spark.createDataFrame([(x,) for x in i], "doc_id long")
    documents = lambda: {v: sum(r.documents for r in totals(spark, store).collect() if r.tokenizer == v) for v in "vw"}
    first = frame(spark, [(i, "some words") for i in range(6)])
    for version in "vw":
        commit_batch(spark, store, "2027/01/10", first, None, file, version)
    assert documents() == {"v": 6, "w": 6}
    commit_batch(spark, store, "delete", None, ids(1), file, "v")
    assert documents() == {"v": 5, "w": 5}
    # A batch that stops before its deltas are written.
    broken = first.withColumn("source", F.lit("other"))
    write = DataFrameWriter.parquet

    def stop(writer, path, *args, **kwargs):
        if "/deltas/" in path:
            raise RuntimeError("stopped")
        return write(writer, path, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(DataFrameWriter, "parquet", stop)
        commit_batch(spark, store, "half", broken, None, file, "v")
    commit_batch(spark, store, "next", frame(spark, [(2, "revised"), (9, "new")]), None, file, "v")
    assert documents() == {"v": 6, "w": 5}
    commit_batch(spark, store, "half", broken, None, file, "v")
    assert documents() == {"v": 7, "w": 5}


def test_totals_follow_inserts_revisions_deletes_and_repeats(spark, tmp_path):
    file, store = tokenizer_path("byte_bpe_50k.json"), str(tmp_path)
    assert totals(spark, store).count() == 0
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "without id"), (3, "same id")]
    first, revised = frame(spark, rows), frame(spark, [(5, "longer than before"), (99, "new")])
    gone = spark.createDataFrame([(6,), (7,), (1234,)], "doc_id long")
    for _ in range(2):
        commit_batch(spark, store, "b1", first, None, file, "v")
        commit_batch(spark, store, "b2", revised, gone, file, "v")
    kept = {tuple(r) for r in first.select("doc_id", "text", "source", "lang").collect() if r[0] not in (5, 6, 7)}
    kept |= {tuple(r) for r in revised.select("doc_id", "text", "source", "lang").collect()}
    expected: dict = {}
    for _, text, source, lang in kept:
        n, size = expected.get((source, lang, "v"), (0, 0))
        expected[source, lang, "v"] = n + 1, size + len(direct("byte_bpe_50k.json", [text])[0])
    assert {tuple(r)[:3]: tuple(r)[3:] for r in totals(spark, store).collect()} == expected
