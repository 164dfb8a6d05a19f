"""Packing of tokenised documents into sequences of bounded length, by repeated patterns.

The number of pieces of each length is all that the plan needs. Patterns of a
few lengths that fill a sequence are fitted to this histogram by non-negative
least squares, rounded to whole repeats, and what is left over is packed
longest first with the best fitting lengths. Each piece then finds its place
from its length and its number among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.writers import new_run_dir, write_mart
from .textbytes import slices
from .tokens import encoder, tokenizer_path

CAPACITY = 4096
# Second lengths tried with each first length when patterns are enumerated.
PARTNERS = 16
PATTERN_PIECES = 5
FIT_ROUNDS = 300
_RANK_BITS = 44


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, keep_ids: bool) -> DataFrame:
    """One row per piece, numbered within its length and task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for part in slices(batches):
            ids, offsets = encoder(tokenizer_file).encode(part.column("text"), end_id)
            raw = memoryview(ids.astype("<u4").tobytes())
            sizes = np.diff(offsets)
            n = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), n)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
            start = piece * capacity
            length = np.minimum(sizes[doc] - start, capacity)
            order = np.argsort(length, kind="stable")
            rank = np.empty(len(doc), np.int64)
            ranked = length[order]
            rank[order] = seen[ranked] + np.arange(len(doc)) - np.searchsorted(ranked, ranked)
            seen += np.bincount(length, minlength=capacity + 1)
            at = offsets[doc] + start
            chunks = [raw[4 * a : 4 * (a + m)] for a, m in zip(at.tolist(), length.tolist())]
            columns = {
                "doc_id": part.column("doc_id").take(pa.array(doc)),
                "piece": pa.array(piece, pa.int32()),
                "start": start,
                "length": length,
                "ids_crc32": pa.array([zlib.crc32(x) for x in chunks], pa.int64()),
                "task": np.full(len(doc), task),
                "rank": rank,
            }
            if keep_ids:
                columns["ids"] = pa.array([bytes(x) for x in chunks], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)
        pa.default_memory_pool().release_unused()

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task long, rank long" + ", ids binary" * keep_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


def _patterns(present: np.ndarray, capacity: int) -> np.ndarray:
    """Fillings of a sequence: rows of lengths in falling order, padded with 0."""
    fits = np.zeros(capacity + 1, np.int64)  # the longest present length up to each gap
    fits[present] = present
    fits = np.maximum.accumulate(fits)
    first = np.repeat(present, PARTNERS)
    share = np.tile(np.arange(PARTNERS, 0, -1), len(present)) / PARTNERS
    rows = [first, fits[np.minimum(((capacity - first) * share).astype(np.int64), capacity)]]
    for _ in range(PATTERN_PIECES - 2):
        rows.append(fits[capacity - np.sum(rows, axis=0)])
    return np.unique(-np.sort(-np.array(rows).T, axis=1), axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares fit of pattern repeats, by accelerated projected gradients."""
    weight = (patterns > 0).astype(np.float64)
    used = np.bincount(patterns.ravel(), weight.ravel(), len(histogram))
    step = 1 / max(1.0, used.max() * patterns.shape[1])
    x = y = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(FIT_ROUNDS):
        residual = np.bincount(patterns.ravel(), (weight * y[:, None]).ravel(), len(histogram)) - histogram
        residual[0] = 0
        new = np.maximum(0, y - step * residual[patterns].sum(axis=1))
        ahead = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        y = new + (momentum - 1) / ahead * (new - x)
        x, momentum = new, ahead
    return x


def plan_sequences(histogram: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Runs of places for all pieces: rows of (length, first number, count, first sequence, offset).

    Piece number ``first + i`` of a length goes to sequence ``first sequence + i``.
    """
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    runs: list[tuple[int, int, int, int, int]] = []
    given = np.zeros_like(left)
    sequences = 0

    def place(lengths: list[int], times: int) -> None:
        nonlocal sequences
        offset = 0
        for length in lengths:
            runs.append((length, int(given[length]), times, sequences, offset))
            given[length] += times
            left[length] -= times
            offset += length
        sequences += times

    def most(lengths: list[int]) -> int:
        return min(int(left[x]) // lengths.count(x) for x in set(lengths))

    present = np.flatnonzero(left)
    if len(present):
        patterns = _patterns(present, capacity)
        patterns = patterns[patterns.sum(axis=1) == capacity]
        repeats = np.rint(fit_repeats(patterns, left)).astype(np.int64)
        for at in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
            lengths = [int(x) for x in patterns[at] if x]
            if times := min(int(repeats[at]), most(lengths)):
                place(lengths, times)
    # What is left: the longest piece first, then always the longest that still fits.
    below = np.arange(capacity + 1)

    def longest(gap: int) -> int:
        while gap and not left[gap]:
            below[gap] = below[gap - 1] if below[gap] == gap else below[below[gap]]
            gap = int(below[gap])
        return gap

    while top := longest(capacity):
        lengths, gap = [top], capacity - top
        left[top] -= 1
        while found := longest(gap):
            lengths.append(found)
            left[found] -= 1
            gap -= found
        for length in lengths:
            left[length] += 1
        place(lengths, most(lengths))
    return np.array(runs, np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Place every document's ids, with an end id, in sequences of at most ``capacity``.

    Only documents longer than a sequence are cut. A null text counts as empty
    and has just its end id; repeated rows and null ids are packed like others.
    With ``keep_ids`` each piece also carries its ids as 4-byte integers.
    """
    folder = new_run_dir(docs.sparkSession, "packing")
    pieces = write_mart(token_pieces(docs, tokenizer_file, end_id, capacity, keep_ids), f"{folder}/pieces")
    counts = pieces.groupBy("length", "task").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = write_mart(counts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), f"{folder}/counts")
    lengths = counts.groupBy("length").agg(F.sum("count").alias("n")).toArrow()
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[lengths["length"].to_numpy()] = lengths["n"].to_numpy()
    runs = plan_sequences(histogram, capacity)
    keys = (runs[:, 0] << _RANK_BITS) + runs[:, 1]
    order = np.argsort(keys)
    keys, runs = keys[order], runs[order]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def locate(length: pa.Array, rank: pa.Array) -> pa.Array:
        number = rank.to_numpy()
        run = runs[np.searchsorted(keys, (length.to_numpy() << _RANK_BITS) + number, side="right") - 1] if len(runs) else runs
        return pa.StructArray.from_arrays([pa.array(run[:, 3] + number - run[:, 1]), pa.array(run[:, 4])], ["sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    ranked = pieces.join(counts.select("length", "task", "before"), ["length", "task"])
    # Only lengths and numbers go to Python here, not the ids.
    return ranked.select(*columns, locate("length", F.col("rank") + F.col("before")).alias("place")).select(*columns, "place.*")


def packed_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_path("word_bpe_49k.json"), 1)
