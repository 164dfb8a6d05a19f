"""Removal of byte strings that occur earlier in the corpus.

Every window of ``WINDOW`` bytes is assigned to the smallest hash among the
shorter strings in it. Neighbouring windows with the same anchor form a
segment, and equal windows always lie in segments of equal anchors. So a
segment seen before is repeated as a whole, a segment whose anchor occurs
nowhere else is new, and only segments that share an anchor but differ are
compared window by window. Each step sorts one bucket of hashes at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.writers import new_run_dir, write_mart
from .textbytes import flat_text, prefix_hashes, slices, span_hash

WINDOW = 100
ANCHOR = 32
# Text bytes for each bucket; the number of buckets follows the size of the corpus.
BUCKET_BYTES = 2 << 20
# Entries that a task gathers before it sends them on.
HELD_ENTRIES = 500_000
# Size of the filter that marks anchors of segments to be compared by window.
FILTER_BITS = 1 << 26

_FIELDS = {"doc": "<i8", "copy": "<i4", "start": "<i8", "n": "<i4", "anchor": "<u4", "key": "<u8"}
_SCHEMA = "bucket long, " + ", ".join(f"{f} binary" for f in _FIELDS)
Entries = dict[str, np.ndarray]


def _pack(entries: Entries, bucket: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per bucket; bytes of equal weight lie together, which compresses well."""
    if not len(bucket):
        return
    order = np.argsort(bucket, kind="stable")
    ranked = bucket[order]
    cuts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1], [True]]))
    columns: dict[str, list] = {"bucket": ranked[cuts[:-1]].astype(np.int64).tolist()}
    for field, kind in _FIELDS.items():
        if field in entries:
            raw = np.ascontiguousarray(entries[field][order].astype(kind)).view(np.uint8).reshape(len(order), -1)
            columns[field] = [raw[a:b].T.tobytes() for a, b in zip(cuts, cuts[1:])]
        else:
            columns[field] = [b""] * (len(cuts) - 1)
    yield pa.RecordBatch.from_pydict(columns, schema=pa.schema([("bucket", pa.int64()), *((f, pa.binary()) for f in _FIELDS)]))


def _unpack(table: pa.Table) -> Entries:
    out = {}
    for field, kind in _FIELDS.items():
        size = np.dtype(kind).itemsize
        parts = [np.frombuffer(x, np.uint8).reshape(size, -1).T for x in table[field].to_pylist() if x]
        if parts:
            out[field] = np.ascontiguousarray(np.concatenate(parts)).view(kind).ravel()
    return out


def _join(parts: list[Entries]) -> Entries:
    return {f: np.concatenate([p[f] for p in parts]) for f in parts[0]} if parts else {}


def _slots(anchor: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    return (anchor.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + bucket.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(64 - 26)


def segments(data: np.ndarray, offsets: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first window, number of windows and anchor hash of each segment."""
    none = np.empty(0, np.int64)
    if len(data) < WINDOW:
        return none, none, none, none.view(np.uint64)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = span_hash(sums, at, at + ANCHOR)
    # The smallest hash of each window, the first one of equals: hash above, place below.
    width = WINDOW - ANCHOR + 1
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    padded = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(ranked)] = ranked
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(data) - WINDOW + 1
    place = (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    lengths = np.diff(offsets)
    inside = np.repeat(offsets[1:], lengths)[:n] >= np.arange(n) + WINDOW
    new = inside.copy()
    new[1:] &= (place[1:] != place[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    running = np.concatenate([[0], np.cumsum(inside)])
    count = np.diff(running[np.concatenate([first, [n]])])
    return np.searchsorted(offsets, first, side="right") - 1, first, count, hashes[place[first]]


def _earlier(entries: Entries) -> np.ndarray:
    """Whether each entry has an earlier one with the same key."""
    order = np.lexsort((entries["start"], entries["copy"], entries["doc"], entries["key"]))
    key = entries["key"][order]
    out = np.zeros(len(key), bool)
    out[order[1:]] = key[1:] == key[:-1]
    return out


def _runs(entries: Entries) -> Entries:
    """Entries with neighbours joined."""
    order = np.lexsort((entries["start"], entries["copy"], entries["doc"]))
    entries = {f: x[order] for f, x in entries.items()}
    if not len(order):
        return entries
    doc, copy, start, n = (entries[f] for f in ("doc", "copy", "start", "n"))
    new = np.ones(len(order), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (copy[1:] != copy[:-1]) | (start[1:] != start[:-1] + n[:-1])
    first = np.flatnonzero(new)
    return {"doc": doc[first], "copy": copy[first], "start": start[first], "n": np.add.reduceat(n, first)}


def _passed_on(table: pa.Table) -> pa.Table | None:
    """Runs that a task has found repeated by itself, for their documents' buckets."""
    bucket = table["bucket"][0].as_py()
    return table.set_column(0, "bucket", pa.array([-1 - bucket] * len(table), pa.int64())) if bucket < 0 else None


def _numbered(docs: DataFrame, folder: str) -> DataFrame:
    """Documents with ``doc`` (null ids before all others) and ``copy`` for repeated ids."""
    chosen = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc"), F.lit(0).alias("copy"), "text")
    if chosen.groupBy("doc").count().filter("count > 1").isEmpty():
        return chosen
    again = F.row_number().over(Window.partitionBy("doc").orderBy("text"))
    return write_mart(chosen.withColumn("copy", again), f"{folder}/numbered")


def _sent(docs: DataFrame, buckets: int, mixed: np.ndarray | None) -> DataFrame:
    """Segments of all texts, or the single windows of segments whose anchor is in ``mixed``."""

    def packed(held: list[Entries]) -> Iterator[pa.RecordBatch]:
        """What is repeated within the task goes straight to its document, as runs."""
        entries = _join(held)
        repeated = _earlier(entries)
        runs = _runs({f: entries[f][repeated] for f in ("doc", "copy", "start")} | {"n": entries["n"][repeated] if "n" in entries else np.ones(repeated.sum(), np.int64)})
        yield from _pack(runs, -1 - _home(runs["doc"], buckets).astype(np.int64))
        first = {f: x[~repeated] for f, x in entries.items()}
        yield from _pack(first, first.pop("bucket"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Entries] = []
        for part in slices(batches):
            data, offsets = flat_text(part.column("text"))
            sums = prefix_hashes(data)
            text, first, n, anchor = segments(data, offsets, sums)
            group = (anchor % np.uint64(buckets)).astype(np.int64)
            anchor = (anchor >> np.uint64(32)).astype(np.uint32)
            if mixed is None:
                entries = {"n": n, "anchor": anchor, "key": span_hash(sums, first, first + n - 1 + WINDOW)}
            else:
                slot = _slots(anchor, group).astype(np.int64)
                use = (mixed[slot >> 6] >> (slot & 63)) & 1 == 1
                text, first, n = text[use], first[use], n[use]
                text = np.repeat(text, n)
                first = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
                entries = {"key": span_hash(sums, first, first + WINDOW)}
                group = (entries["key"] % np.uint64(buckets)).astype(np.int64)
            doc, copy = part.column("doc").to_numpy(), part.column("copy").to_numpy()
            held.append(entries | {"doc": doc[text], "copy": copy[text], "start": first - offsets[text], "bucket": group})
            if sum(len(x["doc"]) for x in held) >= HELD_ENTRIES:
                yield from packed(held)
                held = []
        if held:
            yield from packed(held)

    return docs.mapInArrow(send, _SCHEMA)


def _home(doc: np.ndarray, buckets: int) -> np.ndarray:
    return doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) % np.uint64(buckets)


def _compare_segments(buckets: int):
    """Repeated segments by document, and in rows with negative buckets the anchors to look into."""

    def compare(table: pa.Table) -> pa.Table:
        if (known := _passed_on(table)) is not None:
            return known
        entries, bucket = _unpack(table), table["bucket"][0].as_py()
        repeated = _earlier(entries)
        found = {f: entries[f][repeated] for f in ("doc", "copy", "start", "n")}
        batches = list(_pack(found, _home(found["doc"], buckets)))
        anchors, times = np.unique(entries["anchor"][~repeated], return_counts=True)
        if (times > 1).any():
            batches += _pack({"anchor": anchors[times > 1]}, np.full((times > 1).sum(), -1 - bucket))
        return pa.Table.from_batches(batches, schema=table.schema)

    return compare


def _compare_windows(buckets: int):
    def compare(table: pa.Table) -> pa.Table:
        if (known := _passed_on(table)) is not None:
            return known
        entries = _unpack(table)
        repeated = _earlier(entries)
        found = {f: entries[f][repeated] for f in ("doc", "copy", "start")} | {"n": np.ones(repeated.sum(), np.int32)}
        return pa.Table.from_batches(list(_pack(found, _home(found["doc"], buckets))), schema=table.schema)

    return compare


def _mixed_filter(found: DataFrame) -> np.ndarray:
    """Bits of the anchors to look into; its size does not depend on the corpus."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, anchors in zip(batch.column("bucket").to_pylist(), batch.column("anchor").to_pylist()):
                anchor = np.ascontiguousarray(np.frombuffer(anchors, np.uint8).reshape(4, -1).T).view("<u4").ravel()
                slot = _slots(anchor, np.full(len(anchor), -1 - bucket)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(slot >> 6), pa.array(np.int64(1) << (slot & 63))], ["word", "bits"])

    marked = found.filter("bucket < 0").select("bucket", "anchor").mapInArrow(mark, "word long, bits long")
    words = marked.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out


def _cut(raw: bytes, starts: np.ndarray, counts: np.ndarray) -> tuple[int, int, bytes]:
    """Removed bytes, removed runs and the remaining bytes of one text."""
    change = np.zeros(len(raw) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + counts - 1 + WINDOW, -1)
    gone = np.cumsum(change[:-1]) > 0
    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return int(gone.sum()), runs, np.frombuffer(raw, np.uint8)[~gone].tobytes()


def remove_repeats(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Per document row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``.

    A byte goes if a string of ``WINDOW`` bytes that covers it also starts
    earlier: in a document with a smaller id, or before it in the same one. Null
    ids come first; rows with the same id count as documents of their own,
    ordered by text. Null texts are empty. With ``keep_text`` the remaining
    bytes are returned as ``kept``.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "repeats")
    docs = _numbered(docs, folder)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_BYTES))
    grouped = _sent(docs, buckets, None).groupBy("bucket")
    whole = write_mart(grouped.applyInArrow(_compare_segments(buckets), _SCHEMA), f"{folder}/segments")
    windows = _sent(docs, buckets, _mixed_filter(whole)).groupBy("bucket").applyInArrow(_compare_windows(buckets), _SCHEMA)
    windows = write_mart(windows, f"{folder}/windows")
    repeated = whole.filter("bucket >= 0").union(windows)

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        entries = _unpack(found)
        ids, copies = texts["doc"].to_numpy(), texts["copy"].to_numpy()
        rows = []
        order = np.lexsort((entries["copy"], entries["doc"])) if entries else np.empty(0, np.int64)
        ranked = {f: x[order] for f, x in entries.items()}
        for doc, copy, text in zip(ids.tolist(), copies.tolist(), texts["text"]):
            raw = (text.as_py() or "").encode()
            a, b = (np.searchsorted(ranked["doc"], doc, side) for side in ("left", "right")) if entries else (0, 0)
            if b > a:
                a, b = a + np.searchsorted(ranked["copy"][a:b], copy, "left"), a + np.searchsorted(ranked["copy"][a:b], copy, "right")
            removed, runs, kept = _cut(raw, ranked["start"][a:b], ranked["n"][a:b]) if b > a else (0, 0, raw)
            rows.append((None if doc == -(2**63) else doc, len(raw), removed, runs, hashlib.sha256(kept).hexdigest(), *[kept] * keep_text))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", *["kept"] * keep_text]
        types = [pa.int64()] * 4 + [pa.string()] + [pa.binary()] * keep_text
        columns = list(zip(*rows)) or [[]] * len(names)
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("bucket", pa.array(_home(batch.column("doc").to_numpy(), buckets).astype(np.int64)))

    placed = docs.mapInArrow(place, "doc long, copy int, text string, bucket long")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * keep_text
    return placed.groupBy("bucket").cogroup(repeated.groupBy("bucket")).applyInArrow(cut, schema)


def corpus_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without strings of 100 bytes that occur earlier."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
