"""Removal of phrases that an earlier document has too.

Every window of ``PHRASE`` words is a phrase. Documents lie in chunks. Each chunk
tells the buckets of phrase hashes its phrases, once each, with the first document
that has them; the buckets answer which of them an earlier document elsewhere
confirms. The chunk then compiles an Aho-Corasick automaton of its confirmed and
its own repeated phrases and streams all its documents through it to find every
place where they occur. So a phrase that a third of all documents share costs one
entry a chunk, and no text but the chunk's own is needed to find it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.writers import new_run_dir
from .textbytes import Words, mix, powers, slices

PHRASE = 13
# Text bytes whose phrases one bucket compares; the number of buckets follows the size of the corpus.
BUCKET_BYTES = 2 << 20
# Words are written in symbols for the automaton, so that no state has more successors than this.
SYMBOLS = 256
NO_ID = -(2**63)


def in_chunks(docs: DataFrame) -> DataFrame:
    """``chunk``, ``doc`` (a null id is the smallest of all) and ``text``; a chunk has about 2 MB or one text."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for part in slices(batches):
            yield part.append_column("chunk", pa.array(np.full(len(part), chunk)))
            chunk += 1

    chosen = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text")
    return chosen.mapInArrow(number, "doc long, text string, chunk long")


def phrases(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, and first word and hash of each phrase that lies within one text."""
    hashes = words.hashes()
    n = len(hashes) - PHRASE + 1
    if n < 1:
        return hashes, np.empty(0, np.int64), np.empty(0, np.uint64)
    up, down = powers(len(hashes))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)])])
    ends = np.repeat(words.first[1:], np.diff(words.first))[:n]
    at = np.flatnonzero(np.arange(n) + PHRASE <= ends)
    return hashes, at, mix((sums[at + PHRASE] - sums[at]) * down[at])


def _first_places(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of entries by key, then document, and where in it each distinct key begins."""
    order = np.lexsort((docs, keys))
    ranked = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])[: len(ranked)])


def _packed(values: np.ndarray) -> bytes:
    """Bytes of equal weight together, so that those of no weight compress to nothing."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(raw: bytes, kind: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _sent(chunks: DataFrame, buckets: int) -> DataFrame:
    """For each chunk and bucket the distinct phrases with the first document that has them.

    The bucket is the remainder of a phrase's hash and only the quotient is sent.
    Entries are in order of documents, whose ids are sent as steps.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = Words(part.column("text"), fold=False)
            _, at, keys = phrases(words)
            text = np.searchsorted(words.first, at, side="right") - 1
            docs, chunks = (part.column(c).to_numpy() for c in ("doc", "chunk"))
            for chunk in np.unique(chunks).tolist():
                own = chunks[text] == chunk
                key, doc = keys[own], docs[text[own]]
                order, begins = _first_places(key, doc)
                key, doc = key[order[begins]], doc[order[begins]]
                bucket = (key % np.uint64(buckets)).astype(np.int64)
                order = np.lexsort((doc, bucket))
                used, cuts = np.unique(bucket[order], return_index=True)
                cut = lambda x: np.split(x[order], cuts[1:]) if len(used) else []
                packed = [_packed(k // np.uint64(buckets)) for k in cut(key)], [_packed(np.diff(d, prepend=0)) for d in cut(doc)]
                columns = [pa.array(used), pa.array(np.full(len(used), chunk)), *(pa.array(p, pa.binary()) for p in packed)]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "chunk", "keys", "docs"])

    return chunks.select("doc", "text", "chunk").mapInArrow(send, "bucket long, chunk long, keys binary, docs binary")


def _confirm(buckets: int):
    """Of one bucket's phrases, those that an earlier document of another chunk has, by chunk."""

    def confirm(table: pa.Table) -> pa.Table:
        keys = [_unpacked(x, "<u8") for x in table["keys"].to_pylist()]
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        keys = np.concatenate(keys)
        docs = np.concatenate([np.cumsum(_unpacked(x, "<i8")) for x in table["docs"].to_pylist()])
        order, begins = _first_places(keys, docs)
        first = np.repeat(docs[order[begins]], np.diff(np.append(begins, len(order))))
        later = np.zeros(len(keys), bool)
        later[order] = docs[order] > first
        whole = keys * np.uint64(buckets) + np.uint64(table["bucket"][0].as_py())
        found = [k[l].tobytes() for k, l in zip(np.split(whole, cuts), np.split(later, cuts))]
        return pa.table({"chunk": table["chunk"], "keys": pa.array(found, pa.binary())}).filter(pa.array([bool(f) for f in found]))

    return confirm


def occurrences(hashes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places in a row of words where the phrases that begin at ``begins`` occur, and which."""
    if not len(begins):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    used = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(used, begins, 1)
    np.add.at(used, begins + PHRASE, -1)
    vocabulary = np.unique(hashes[np.cumsum(used[:-1]) > 0])
    code = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[code] == hashes
    width = 1
    while SYMBOLS**width < len(vocabulary):
        width += 1
    # Each place of a word has symbols of its own, so no match begins inside a word. 1 stands for other words.
    symbols = [np.where(known, 2 + SYMBOLS * k + code // SYMBOLS**k % SYMBOLS, 1) for k in range(width)]
    line = np.stack(symbols, axis=1).astype("<u4").tobytes().decode("utf-32-le")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, begin in enumerate((begins * width).tolist()):
        automaton.add_word(line[begin : begin + PHRASE * width], number)
    automaton.make_automaton()
    found = np.array(list(automaton.iter(line)), np.int64).reshape(-1, 2)
    return (found[:, 0] + 1) // width - PHRASE, found[:, 1]


def repeated_words(words: Words, docs: np.ndarray, confirmed: np.ndarray) -> np.ndarray:
    """Whether each word lies in a phrase of an earlier document, here or among the ``confirmed`` ones."""
    hashes, at, keys = phrases(words)
    doc = docs[np.searchsorted(words.first, at, side="right") - 1]
    order, begins = _first_places(keys, doc)
    ends = np.append(begins[1:], len(order))
    first = doc[order[begins]]
    elsewhere = np.isin(keys[order[begins]], confirmed)
    wanted = elsewhere | (doc[order[ends - 1]] > first)
    first = np.where(elsewhere, NO_ID, first)[wanted]
    place, phrase = occurrences(hashes, at[order[begins]][wanted])
    # The automaton reads all texts as one line; places that reach into the next text don't count.
    text = np.searchsorted(words.first, place, side="right") - 1
    gone = (place + PHRASE <= words.first[text + 1]) & (docs[text] > first[phrase])
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, place[gone], 1)
    np.add.at(change, place[gone] + PHRASE, -1)
    return np.cumsum(change[:-1]) > 0


def remove_phrases(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Per document row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``.

    A word goes if ``PHRASE`` words in a row that hold it also occur in a
    document with a smaller id. The rest, joined by single spaces, has the given
    digest; with ``keep_text`` it is returned as ``kept``. Null texts have no
    words. Documents without an id come before all others. Rows with the same id
    take nothing from each other. Phrases of different chunks are compared by
    64-bit hashes.
    """
    folder = new_run_dir(docs.sparkSession, "phrases")
    in_chunks(docs).write.option("compression", "zstd").parquet(f"{folder}/chunks")
    chunks = docs.sparkSession.read.parquet(f"{folder}/chunks")
    total = chunks.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_BYTES))
    confirmed = _sent(chunks, buckets).groupBy("bucket").applyInArrow(_confirm(buckets), "chunk long, keys binary")

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        texts = texts.combine_chunks()
        column = pa.concat_arrays(texts["text"].chunks) if len(texts) else pa.array([], pa.string())
        words, ids = Words(column, fold=False), texts["doc"].to_numpy()
        keys = np.frombuffer(b"".join(found["keys"].to_pylist()), np.uint64)
        kept = ~repeated_words(words, ids, keys)
        rest = []
        for text, a, b in zip(column, words.first, words.first[1:]):
            # Bytes are split at exactly the separators of words.
            rest.append(b" ".join(compress((text.as_py() or "").encode().split(), kept[a:b].tolist())))
        running = np.concatenate([[0], np.cumsum(kept)])
        size = np.diff(words.first)
        out = {
            "doc_id": pa.array(ids, mask=ids == NO_ID),
            "n_words": pa.array(size),
            "n_removed": pa.array(size - np.diff(running[words.first])),
            "kept_sha256": pa.array([hashlib.sha256(r).hexdigest() for r in rest], pa.string()),
        }
        return pa.table(out | ({"kept": pa.array([r.decode() for r in rest], pa.string())} if keep_text else {}))

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept string" * keep_text
    return chunks.groupBy("chunk").cogroup(confirmed.groupBy("chunk")).applyInArrow(cut, schema)


def corpus_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without phrases of 13 words that an earlier one has."""
    return remove_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet"))
