"""Tokenised corpora as compressed binary shards in document order.

A shard is a folder ``shard=N`` of Parquet files whose rows are coded blocks.
Blocks do not depend on each other: each has its documents' ids and lengths,
its place in the whole id sequence, coder states at several checkpoints and a
checksum, so any number of readers can decode a corpus at once. The frequency
table that all blocks share lies beside the shards.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.writers import new_run_dir
from .range_coder import LANES, Coder, frequency_table
from .textbytes import slices
from .tokens import encoder, tokenizer_path

BLOCK_SCHEMA = (
    "shard long, start long, n_tokens long, doc_ids binary, lengths binary, "
    "code binary, states binary, firsts binary, checksum long"
)


def tokenize_in_order(docs: DataFrame, tokenizer_file: str, end_id: int, shards: int) -> DataFrame:
    """Ids of every document in ascending ``doc_id`` order, several documents to a row.

    Null ids come first and repeated ids are ordered by text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for part in slices(batches):
            ids, offsets = encoder(tokenizer_file).encode(part.column("text"), end_id)
            known = part.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            doc_ids = part.column("doc_id").fill_null(0).to_numpy()
            yield pa.RecordBatch.from_pydict(
                {
                    "shard": [shard],
                    "before": [before],
                    "n_tokens": [len(ids)],
                    "doc_ids": [np.stack([doc_ids, known], axis=1).astype("<i8").tobytes()],
                    "lengths": [np.diff(offsets).astype("<i8").tobytes()],
                    "ids": [ids.astype("<u2" if ids.max(initial=0) < 1 << 16 else "<u4").tobytes()],
                }
            )
            before += len(ids)

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = chosen.repartitionByRange(shards, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(encode, "shard long, before long, n_tokens long, doc_ids binary, lengths binary, ids binary")


def _ids(row: dict) -> np.ndarray:
    return np.frombuffer(row["ids"], "<u2" if len(row["ids"]) == 2 * row["n_tokens"] else "<u4")


def count_ids(tokens: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each id occurs in the whole corpus; one number per vocabulary entry."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                total += np.bincount(_ids(row), minlength=vocabulary)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    counted = tokens.select("n_tokens", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(vocabulary, np.int64)
    out[counted["id"].to_numpy()] = counted["n"].to_numpy()
    return out


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, work_dir: str) -> None:
    """Encode every whole text and write the coded blocks and their frequency table below ``path``."""
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = tokenize_in_order(docs, tokenizer_file, end_id, shards)
    ordered.write.option("compression", "zstd").parquet(f"{work_dir}/ids")
    tokens = spark.read.parquet(f"{work_dir}/ids")
    vocabulary = max(end_id + 1, encoder(tokenizer_file).tokenizer.get_vocab_size())
    table = frequency_table(count_ids(tokens, vocabulary))
    spark.createDataFrame(pa.table({"id": np.arange(vocabulary), "frequency": table.astype(np.int64)})).coalesce(1).write.parquet(f"{path}/table")

    # Where each shard starts in the whole sequence: one number per shard.
    sizes = tokens.groupBy("shard").agg(F.sum("n_tokens").alias("n")).toArrow()
    order = np.argsort(sizes["shard"].to_numpy())
    totals = sizes["n"].to_numpy()[order]
    starts = dict(zip(sizes["shard"].to_numpy()[order].tolist(), (np.cumsum(totals) - totals).tolist()))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(table)
        for batch in batches:
            for row in batch.to_pylist():
                ids = _ids(row)
                words, states, firsts = coder.encode(ids)
                yield pa.RecordBatch.from_pydict(
                    {k: [row[k]] for k in ("shard", "n_tokens", "doc_ids", "lengths")}
                    | {
                        "start": [starts[row["shard"]] + row["before"]],
                        "code": [words.astype("<u4").tobytes()],
                        "states": [states.astype("<u8").tobytes()],
                        "firsts": [firsts.astype("<i8").tobytes()],
                        "checksum": [zlib.crc32(ids.astype("<u4").tobytes())],
                    }
                ).select([x.split()[0] for x in BLOCK_SCHEMA.split(", ")])

    tokens.mapInArrow(code, BLOCK_SCHEMA).write.option("compression", "none").partitionBy("shard").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode all blocks: a row per document with its place, length and the checksum of its ids.

    A block whose ids do not match its checksum raises an error.
    """
    table = spark.read.parquet(f"{path}/table").orderBy("id").toArrow()["frequency"].to_numpy()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(table)
        for batch in batches:
            for row in batch.to_pylist():
                states = np.frombuffer(row["states"], "<u8").reshape(-1, LANES)
                ids = coder.decode(np.frombuffer(row["code"], "<u4"), states, np.frombuffer(row["firsts"], "<i8"), row["n_tokens"])
                raw = memoryview(ids.astype("<u4").tobytes())
                if zlib.crc32(raw) != row["checksum"]:
                    raise ValueError(f"damaged token block at position {row['start']}")
                docs = np.frombuffer(row["doc_ids"], "<i8").reshape(-1, 2)
                lengths = np.frombuffer(row["lengths"], "<i8")
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[:, 0], mask=docs[:, 1] == 0), pa.array(row["start"] + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def corpus_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and return what reading these gives per document."""
    folder = new_run_dir(spark, "token_files")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    write_token_files(docs, f"{folder}/corpus", tokenizer_path("byte_bpe_50k.json"), 0, folder)
    return read_token_files(spark, f"{folder}/corpus")
