"""Quality scores from an additive model over measures of the whole text.

The model never sees a document's id, source or language, only shares and
counts of its characters, words and lines.  It is fitted on the driver to a
bounded sample of labelled documents and then scores every document inside the
tasks that read it.

Documents whose id has checksum remainder 1 (a third) are held out: their
labels are never used for fitting.  Null texts count as empty and get a score
like any other.  Unlabelled, repeated and extra rows are harmless.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.additive_model import AdditiveModel, fit
from quire.sources.tables import read_table

#: Labelled documents used for fitting, at most.
TRAINING_DOCUMENTS = 10_000

LETTERS = np.array([chr(b).isalpha() and b < 128 or b >= 128 for b in range(256)])
UPPER = np.array([65 <= b <= 90 for b in range(256)])
DIGITS = np.array([48 <= b <= 57 for b in range(256)])
SPACES = np.array([b in b" \t\n\r\x0b\x0c" for b in range(256)])
STOPS = np.array([b in b".,;:'\"()-" for b in range(256)])
SHOUTS = np.array([b in b"!?" for b in range(256)])
CLASSES = np.array([LETTERS, UPPER, DIGITS, SPACES, STOPS, SHOUTS, ~(LETTERS | DIGITS | SPACES | STOPS | SHOUTS)],
                   dtype=float)


def text_measures(text: str) -> np.ndarray:
    """Shares and counts that describe one text."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    shares = CLASSES @ np.bincount(data, minlength=256) / max(1, len(data))
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    followed = sum(a == b for a, b in zip(words, words[1:]))
    return np.array([*shares, np.log1p(len(words)), len(text) / n, len(set(words)) / n, followed / n,
                     len(set(lines)) / len(lines), len(lines) / n])


N_MEASURES = len(text_measures(""))


def measured(text: Column) -> Column:
    """Array column of the measures of a text column."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([text_measures(text) for text in texts], dtype=object)

    return measure(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that is kept for testing."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def fit_quality(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCUMENTS) -> AdditiveModel:
    """Fit to at most ``max_docs`` labelled documents outside the held-out third.

    The sample takes the smallest hashes of the ids, so it is the same in every
    run and spread over the whole table.
    """
    sample = (labels.filter(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
              .select(F.col("doc_id").alias("labelled_id"), "quality")
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_docs))
    rows = (docs.select("doc_id", "text")
            .join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id"))
            .select("quality", measured(F.col("text")).alias("measures")).toPandas())
    features = np.array(rows["measures"].tolist(), dtype=float).reshape(-1, N_MEASURES)
    return fit(features, rows["quality"].to_numpy(float))


def scored(text: Column, model: AdditiveModel) -> Column:
    """Probability column that a text is of good quality."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            measures = np.array([text_measures(text) for text in texts]).reshape(-1, N_MEASURES)
            yield pd.Series(model.scores(measures))

    return score(F.coalesce(text, F.lit("")))


def score_documents(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` and ``predicted``."""
    scores = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         scored(F.col("text"), model).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a model fitted to the label table."""
    docs = read_table(spark, folder, "documents")
    return score_documents(docs, fit_quality(docs, read_table(spark, folder, "labels")))
