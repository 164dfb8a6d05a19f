"""Exact nearest vectors by distributed selection of score histograms.

Vectors are packed into blocks once. Every query block meets every vector block
as a pair of matrices, and each pass over the pairs narrows the histogram bin
that holds a query's k-th score until that score is known. The last pass keeps
only scores that reach it, so no full score list is ever stored or sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.writers import new_run_dir, write_mart

BLOCK_ROWS = 1024
# Widths of the histogram bins of each pass; the last must be 1.
BIN_WIDTHS = (1024, 1)


def integer_blocks(vectors: DataFrame, id_column: str, vector_column: str, scale: float) -> DataFrame:
    """Pack ``floor(scale * component)`` vectors into blocks of equal length vectors.

    Rows with a null id, a null vector, or a null or non-finite component are
    left out.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            batch = batch.filter(pa.compute.and_(batch.column(0).is_valid(), batch.column(1).is_valid()))
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            lists = batch.column(1)
            lengths = np.asarray(lists.value_lengths())
            values = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
            begin = np.cumsum(lengths) - lengths
            for length in np.unique(lengths[lengths > 0]):
                rows = np.flatnonzero(lengths == length)
                matrix = values[begin[rows][:, None] + np.arange(length)]
                usable = np.isfinite(matrix).all(axis=1)
                rows, matrix = rows[usable], matrix[usable]
                for at in range(0, len(rows), BLOCK_ROWS):
                    part = slice(at, at + BLOCK_ROWS)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "block": [number],
                            "width": [int(length)],
                            "ids": [ids[rows[part]].astype("<i8").tobytes()],
                            "matrix": [matrix[part].astype("<i8").tobytes()],
                        }
                    )
                    number += 1

    chosen = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    return chosen.mapInArrow(pack, "block long, width long, ids binary, matrix binary")


def query_blocks(blocks: DataFrame, every: int, parts: int) -> DataFrame:
    """Blocks of the vectors whose id is divisible by ``every``, with where each came from."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}

        def packed(width: int) -> pa.RecordBatch:
            nonlocal number
            ids, matrices, homes = (np.concatenate(x) for x in zip(*held.pop(width)))
            number += 1
            return pa.RecordBatch.from_pydict(
                {"q_block": [number], "width": [width], "q_ids": [ids.tobytes()], "q_matrix": [matrices.tobytes()], "q_homes": [homes.tobytes()]}
            )

        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], "<i8")
                at = np.flatnonzero(ids % every == 0)
                if len(at):
                    width = row["width"]
                    matrix = np.frombuffer(row["matrix"], "<i8").reshape(len(ids), width)
                    homes = np.stack([np.full(len(at), row["block"]), at], axis=1)
                    held.setdefault(width, []).append((ids[at], matrix[at], homes))
                    if sum(len(x[0]) for x in held[width]) >= BLOCK_ROWS:
                        yield packed(width)
        for width in list(held):
            yield packed(width)

    schema = "q_block long, width long, q_ids binary, q_matrix binary, q_homes binary"
    return blocks.repartition(parts).mapInArrow(pick, schema)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products; fast floating point where that is exact."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    if bound < 2**53:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


def _scored(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Scores of one pair of blocks, and a mask without each query's own row."""
    ids, q_ids = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["q_ids"], "<i8")
    width = row["width"]
    scores = inner_products(np.frombuffer(row["q_matrix"], "<i8").reshape(-1, width), np.frombuffer(row["matrix"], "<i8").reshape(-1, width))
    homes = np.frombuffer(row["q_homes"], "<i8").reshape(-1, 2)
    others = np.ones(scores.shape, bool)
    own = np.flatnonzero(homes[:, 0] == row["block"])
    others[own, homes[own, 1]] = False
    return ids, q_ids, scores, others


def top_k(vectors: DataFrame, k: int = 10, every: int = 100, id_column: str = "vec_id", vector_column: str = "embedding", scale: float = 1024.0) -> DataFrame:
    """The ``k`` highest integer inner products of every query row with all other rows.

    Queries are the rows whose id is divisible by ``every``. Components count as
    ``floor(scale * x)``. Ties go to the smaller id. Vectors of different
    lengths are not compared. A repeated row is a row of its own, both as a
    query and as a candidate. Columns: query_id, rank (from 1), vec_id, score.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "vector_search")
    blocks = write_mart(integer_blocks(vectors, id_column, vector_column, scale), f"{folder}/blocks")
    rows = blocks.select(F.sum(F.octet_length("ids") / 8)).first()[0] or 0
    parts = max(1, round(rows / every / BLOCK_ROWS))
    queries = write_mart(query_blocks(blocks, every, parts), f"{folder}/queries")

    # ``low`` is the least score that can still be among the k highest, and
    # ``above`` how many scores lie over the bin that starts there.
    known = None
    for level, width in enumerate(BIN_WIDTHS):
        span = BIN_WIDTHS[level - 1] if level else None
        counts = _meet(blocks, queries, known).mapInArrow(_histogram(k, width, span), "q_block long, q_row long, bin long, n long")
        counts = counts.groupBy("q_block", "q_row", "bin").agg(F.sum("n").alias("n"))
        if known is not None:
            counts = counts.join(known.select("q_block", F.posexplode("bounds").alias("q_row", "b")).select("q_block", "q_row", "b.above"), ["q_block", "q_row"])
        else:
            counts = counts.withColumn("above", F.lit(0).cast("long"))
        down = Window.partitionBy("q_block", "q_row").orderBy(F.desc("bin"))
        counts = counts.withColumn("so_far", F.col("above") + F.sum("n").over(down))
        # The first bin that reaches k holds the k-th score; with fewer scores than k all stay.
        picked = counts.groupBy("q_block", "q_row").agg(
            F.coalesce(F.max(F.when(F.col("so_far") >= k, F.col("bin"))), F.min("bin")).alias("bin"),
            F.coalesce(F.max(F.when(F.col("so_far") < k, F.col("so_far"))), F.max("above")).alias("reached"),
            F.max("so_far").alias("total"),
        )
        low = F.col("bin") * width
        above = F.when(F.col("total") >= k, F.col("reached")).otherwise(F.lit(0))
        known = picked.select("q_block", "q_row", low.alias("low"), above.cast("long").alias("above"))
        known = _aligned(known, queries)
        known = write_mart(known, f"{folder}/bounds_{level}")

    best = _meet(blocks, queries, known).mapInArrow(_reaching(k), "q_block long, q_row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("q_block", "q_row").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _aligned(known: DataFrame, queries: DataFrame) -> DataFrame:
    """Bounds as one array per query block, in the order of its queries."""
    rows = queries.select("q_block", F.explode(F.sequence(F.lit(0).cast("long"), (F.octet_length("q_ids") / 8).cast("long") - 1)).alias("q_row"))
    rows = rows.join(known, ["q_block", "q_row"], "left")
    entry = F.struct("q_row", F.coalesce("low", F.lit(0)).alias("low"), F.coalesce("above", F.lit(0)).alias("above"))
    return rows.groupBy("q_block").agg(F.sort_array(F.collect_list(entry)).alias("bounds"))


def _meet(blocks: DataFrame, queries: DataFrame, known: DataFrame | None) -> DataFrame:
    """Every query block with every vector block: a few rows, each a pair of matrices."""
    if known is not None:
        queries = queries.join(known.select("q_block", F.col("bounds.low").alias("low")), "q_block")
    return blocks.crossJoin(queries.withColumnRenamed("width", "q_width")).filter("width = q_width").drop("q_width")


def _histogram(k: int, width: int, span: int | None):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, _, scores, others = _scored(row)
                if span:
                    low = np.array(row["low"])[:, None]
                    others &= (scores >= low) & (scores < low + span)
                out = []
                for q in range(len(scores)):
                    found = scores[q][others[q]]
                    if len(found) > k:  # lower ones cannot be among the k highest
                        found = found[found >= np.partition(found, -k)[-k]]
                    bins, n = np.unique(found // width, return_counts=True)
                    out.append((np.full(len(bins), q), bins, n))
                q_row, bins, n = (np.concatenate(x) for x in zip(*out))
                block = np.full(len(bins), row["q_block"])
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(q_row), pa.array(bins), pa.array(n)], ["q_block", "q_row", "bin", "n"])

    return count


def _reaching(k: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, q_ids, scores, others = _scored(row)
                others &= scores >= np.array(row["low"])[:, None]
                q, at = np.nonzero(others)
                order = np.lexsort((ids[at], -scores[q, at], q))
                q, at = q[order], at[order]
                place = np.arange(len(q)) - np.searchsorted(q, q)
                q, at = q[place < k], at[place < k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(q), row["q_block"])), pa.array(q), pa.array(q_ids[q]), pa.array(ids[at]), pa.array(scores[q, at])],
                    ["q_block", "q_row", "query_id", "vec_id", "score"],
                )

    return keep


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth id in the embeddings table."""
    return top_k(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
