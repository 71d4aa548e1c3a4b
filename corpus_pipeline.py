"""Turn a document table into token ids ready for training.

Five stages run in turn.  Each takes all documents that the stage before it
kept, and its result is written before the next one starts, so a lost executor
costs at most the running stage.

1. quality: drop documents that the quality model rejects.
2. near duplicates: keep one document of each group.
3. secrets: replace passwords, keys and random-looking strings with a mask.
4. mixture: order the documents so that every stretch has the target mixture.
5. tokens: encode the texts, and check that decoding gives them back.

The result carries each document's place in the mixture as ``slot`` and
``rank``, since Spark may read a table's files in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import byte_tokens, mixing, near_duplicates, quality_model, secrets
from quire.operators.store import materialize, remove_tables, tables_made
from quire.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a quality score of at least one half, by a model fitted to the label table."""
    model = quality_model.fit_quality(docs, read_table(spark, folder, "labels"))
    return docs.filter(quality_model.scored(F.col("text"), model) >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group; repeated rows count once."""
    kept = near_duplicates.near_duplicates(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every secret in their texts masked and ``n_chars`` brought up to date."""
    ratios = secrets.train_ratios(secrets.training_strings(docs))
    found = secrets.scan(docs, ratios)
    text = secrets.masked(F.col("text"), F.col("found"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def in_mixture_order(docs: DataFrame) -> DataFrame:
    """All documents sorted by their place in the mixture, with its ``slot`` and ``rank``."""
    places = mixing.mix(docs).select("doc_id", "slot", "rank").dropDuplicates(["doc_id"])
    return docs.join(places, "doc_id").orderBy("slot", "rank", "doc_id")


def order_by_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, written in mixture order: file by file and row by row."""
    return in_mixture_order(docs).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document in mixture order, as little-endian unsigned 32-bit integers.

    ``exact`` tells that decoding the ids gives the text back.  Sorting by
    ``slot``, ``rank`` and ``doc_id`` restores the order after any later read.
    """
    both = in_mixture_order(docs).select("doc_id", "lang", "source", "slot", "rank", F.coalesce("text", F.lit("")).alias("text"),
                       byte_tokens.round_trip(F.col("text"), byte_tokens.default_ranks()).alias("t"))
    return both.select("doc_id", "lang", "source", F.floor(F.length("t.ids") / 4).cast("long").alias("n_tokens"),
                       F.col("t.ids").alias("token_ids"), (F.col("t.back") == F.encode("text", "UTF-8")).alias("exact"),
                       "slot", "rank")


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mixture", order_by_mixture),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``.

    What a stage wrote on its way is removed once its result is there.
    """
    docs, before = read_table(spark, folder, "documents"), tables_made()
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
        remove_tables(spark, before)
    return docs
