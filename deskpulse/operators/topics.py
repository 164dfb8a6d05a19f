"""Topic suggestion for tickets: multinomial naive Bayes over subject words.

Each ticket becomes one vector of its distinct words (lower-cased subject words,
plus its priority and requester class), hashed to a fixed number of features.
Every tag of a tagged ticket is one training example. A suggestion is computed
within the ticket's own row, so tickets are never paired with tags.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ticket_words(fct: DataFrame) -> DataFrame:
    """One row per ticket with the distinct words over all its rows."""
    words = F.filter(F.split(F.lower(F.coalesce(F.col("subject"), F.lit(""))), r"[^\p{L}\p{N}]+"),
                     lambda w: F.length(w) > 1)
    extras = F.array(
        F.concat(F.lit("priority="), F.coalesce(F.col("priority"), F.lit("none"))),
        F.concat(F.lit("requester="), F.coalesce(F.col("requester_type"), F.lit("none"))),
    )
    return fct.groupBy("ticket_id").agg(F.array_distinct(F.flatten(F.collect_set(F.concat(words, extras)))).alias("words"))


def training_examples(tickets: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per tag of each tagged ticket, with the ticket's columns.

    Both sides grow with the tickets, and stored files are far smaller than the
    rows in them, so a broadcast chosen by file size may not fit the driver.
    """
    return labels.hint("merge").join(tickets, "ticket_id")


def suggest_topics(
    fct: DataFrame, tags: DataFrame, held_out: Column | None = None, smoothing: float = 1.0, features: int = 1 << 14
) -> DataFrame:
    """One row per distinct ticket_id of ``fct``: ``predicted_tag`` and its probability ``score``.

    ``tags`` is ``ticket_tags``; tickets matching ``held_out`` (a condition on
    ``ticket_id``) are not used for training. Without any tag to learn from, both
    columns are NULL.
    """
    tickets = HashingTF(inputCol="words", outputCol="features", numFeatures=features, binary=True).transform(ticket_words(fct))
    labels = tags if held_out is None else tags.where(~held_out)
    if labels.isEmpty():
        return tickets.select("ticket_id", F.lit(None).cast("string").alias("predicted_tag"), F.lit(None).cast("double").alias("score"))
    indexer = StringIndexer(inputCol="tag", outputCol="label").fit(labels)
    examples = indexer.transform(training_examples(tickets, labels))
    model = NaiveBayes(smoothing=smoothing).fit(examples)
    named = IndexToString(inputCol="prediction", outputCol="predicted_tag", labels=indexer.labels)
    return named.transform(model.transform(tickets)).select(
        "ticket_id", "predicted_tag", F.array_max(vector_to_array("probability")).alias("score")
    )
