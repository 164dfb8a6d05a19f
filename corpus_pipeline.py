"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept. All but the last
return documents with the same columns; the last returns their places in
sequences. Between stages the documents are written and read again, so a lost
executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.llm.decontamination import remove_contaminated
from deskpulse.llm.jaccard import keep_one_per_group
from deskpulse.llm.packing import pack_documents
from deskpulse.llm.quality import corpus_model, keep_good
from deskpulse.llm.redaction import fit_spans, redact_documents
from deskpulse.llm.tokens import tokenizer_path
from deskpulse.sources.writers import new_run_dir, write_mart


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier takes for poor or toxic."""
    return keep_good(docs, corpus_model(spark, sf_dir, docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return keep_one_per_group(docs, size=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redact_documents(docs, fit_spans(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the token ids of all documents in sequences of 4096."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), 1, keep_ids=True)


STAGES = [
    ("quality", select_quality),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = write_mart(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
