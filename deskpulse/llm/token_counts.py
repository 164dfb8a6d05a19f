"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A store is a folder with two tables, each with one folder per committed batch:
``entries`` holds signed token counts per document, ``deltas`` their sums per
group. A batch that deletes or revises documents writes the opposite of what
these documents count so far, so totals are always a plain sum of all deltas.
Only entries of batches with deltas count: a batch that stopped is not there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.writers import new_run_dir
from .textbytes import slices
from .tokens import encoder, tokenizer_path

GROUP = ("source", "lang", "tokenizer")
ENTRY_SCHEMA = "doc_id long, source string, lang string, tokenizer string, documents long, tokens long, batch string"


def count_tokens(docs: DataFrame, tokenizer_file: str, version: str) -> DataFrame:
    """One row per document row with its token count; a null text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            _, offsets = encoder(tokenizer_file).encode(part.column("text"))
            yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(offsets[1:] - offsets[:-1])], ["doc_id", "source", "lang", "tokens"])

    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"), "text"]
    counted = docs.select(*columns).mapInArrow(count, "doc_id long, source string, lang string, tokens long")
    return counted.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), F.lit(1).cast("long").alias("documents"), "tokens")


def _committed(spark: SparkSession, store: str, table: str) -> DataFrame:
    try:
        return spark.read.schema(ENTRY_SCHEMA).parquet(f"{store}/{table}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ENTRY_SCHEMA)


def commit_batch(spark: SparkSession, store: str, batch: str, upserts: DataFrame | None, deletes: DataFrame | None, tokenizer_file: str, version: str) -> None:
    """Apply one batch: ``upserts`` are new or revised documents, ``deletes`` has ``doc_id``.

    Upserts are counted for this tokenizer version, and revise what it counted
    before; deletes take documents out of the totals of every version. The deltas
    are written last and make the batch count. A batch that stopped before is
    written anew, and one that is committed for the version is left alone, so a
    repeated call changes nothing. Documents without an id can be added but not
    revised or deleted. Batches are applied one after another; their names may
    hold any characters.
    """
    # Folders are named by a digest, which is safe in any path.
    batch = hashlib.sha256(repr((batch, version)).encode()).hexdigest()
    deltas = _committed(spark, store, "deltas")
    if not deltas.filter(F.col("batch") == batch).isEmpty():
        return
    counted = [count_tokens(upserts, tokenizer_file, version)] if upserts is not None else []
    touched = [x.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(gone).alias("gone")) for x, gone in ((upserts, False), (deletes, True)) if x is not None]
    if touched and not deltas.isEmpty():
        ids = (touched[0] if len(touched) == 1 else touched[0].union(touched[1])).groupBy("doc_id").agg(F.max("gone").alias("gone"))
        earlier = _committed(spark, store, "entries").join(deltas.select("batch").distinct(), "batch", "left_semi")
        old = earlier.join(ids, "doc_id").filter(F.col("gone") | (F.col("tokenizer") == version))
        old = old.groupBy("doc_id", *GROUP).agg((-F.sum("documents")).alias("documents"), (-F.sum("tokens")).alias("tokens"))
        counted.append(old.filter("documents != 0"))
    if not counted:
        return
    entries = counted[0] if len(counted) == 1 else counted[0].unionByName(counted[1])
    entries.write.mode("overwrite").parquet(f"{store}/entries/batch={batch}")
    sums = spark.read.parquet(f"{store}/entries/batch={batch}").groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.write.mode("overwrite").parquet(f"{store}/deltas/batch={batch}")


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version; null groups are kept."""
    summed = _committed(spark, store, "deltas").groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return summed.filter("documents != 0")


def corpus_token_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Commit the whole documents table as the first batch of a new store and read its totals."""
    store = new_run_dir(spark, "token_counts")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    commit_batch(spark, store, "initial", docs, None, tokenizer_path("byte_bpe_50k.json"), "byte_bpe_50k")
    return totals(spark, store)
