"""Quality rules: a threshold table compiled into one Spark projection.

Every measure is a column expression over the whole text, so the rules run
inside the scan without user functions or shuffles.  A word is a run of
characters other than ASCII white space.

Null and empty texts have no words; they fail the base rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish prose.
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "that", "der", "die", "und", "für", "zu", "le", "la",
              "de", "des", "et", "est", "que", "el", "los", "y", "en", "para", "por", "no")

MIN_WORDS = 50

#: (measure, lowest allowed, highest allowed); None leaves a side open.
RULES = (
    ("mean_word_chars", 2.5, 14.0),
    ("symbols_per_word", None, 0.3),
    ("dup_line_ratio", None, 0.4),
    ("n_stop_words", 2, None),
)


def words(text: Column) -> Column:
    """Words of a text, in order."""
    trimmed = F.btrim(text, F.lit(SPACE_CHARACTERS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))


def line_counts(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARACTERS)) != "")


def before(i: Column) -> Column:
    """The previous index, or 0."""
    return F.greatest(i - 1, F.lit(0))


def with_measures(docs: DataFrame) -> DataFrame:
    """Count words, characters, symbols, lines and repeats of every text.

    ``n_repeat_words`` counts the words in three-word windows that occur at
    least twice.  Window hashes tell which texts have no repeat at all; for the
    others the windows themselves are sorted with their positions, so equal
    ones are neighbours.  A repeated window covers three words, less its
    overlap with the repeated window before it.

    Each step is a projection of its own: an array that a lambda looks into
    must be a column, or it would be built again for every element.
    """
    starts = F.slice("w", 1, F.greatest(F.size("w") - 2, F.lit(0)))
    steps = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    steps = steps.select(
        "doc_id", words(F.col("text")).alias("w"), line_counts(F.col("text")).alias("lines"),
        F.length(F.translate("text", SPACE_CHARACTERS, "")).alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).alias("n_symbols"))
    counts = ["doc_id", "word_chars", "n_symbols", "n_words", "n_lines", "n_dup_lines", "n_stop_words"]
    steps = steps.select(
        "doc_id", "w", "word_chars", "n_symbols", F.size("w").alias("n_words"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.size(F.array_intersect("w", F.array(*[F.lit(s) for s in STOP_WORDS]))).alias("n_stop_words"),
        F.transform(starts, lambda x, i: F.xxhash64(x, F.get("w", i + 1), F.get("w", i + 2))).alias("hashes"))
    steps = steps.select(*counts, F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.sort_array(F.transform(starts, lambda x, i: F.struct(
            F.concat_ws(" ", x, F.get("w", i + 1), F.get("w", i + 2)).alias("window"), i.alias("at"))))).alias("s"))
    steps = steps.select(*counts, F.sort_array(F.transform(
        F.filter("s", lambda x, j: (x["window"] == F.get("s", j + 1)["window"])
                 | ((j > 0) & (x["window"] == F.get("s", before(j))["window"]))),
        lambda x: x["at"])).alias("repeats"))
    covered = F.aggregate(
        F.transform("repeats", lambda x, j: F.when(j == 0, 3).otherwise(
            F.least(x - F.get("repeats", before(j)), F.lit(3)))),
        F.lit(0), lambda total, x: total + x)
    return steps.select(*counts, F.coalesce(covered, F.lit(0)).alias("n_repeat_words"))


def verdict(rules=RULES) -> Column:
    """True where every measure lies within its bounds."""
    measures = {
        "mean_word_chars": F.col("word_chars") / F.col("n_words"),
        "symbols_per_word": F.col("n_symbols") / F.col("n_words"),
        "dup_line_ratio": F.col("n_dup_lines") / F.col("n_lines"),
        "n_stop_words": F.col("n_stop_words"),
    }
    passed = F.lit(True)
    for name, low, high in rules:
        if low is not None:
            passed = passed & (measures[name] >= low)
        if high is not None:
            passed = passed & (measures[name] <= high)
    return passed


def apply_rules(docs: DataFrame, rules=RULES) -> DataFrame:
    """Measure every text and judge it by ``rules``.

    One row per input row: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under
    fifty words, or over half of the words repeated) and ``kept``.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return with_measures(docs).select(
        "doc_id", *[F.col(c).cast("long").alias(c) for c in counts], failed.alias("base_failed"),
        F.when(failed, False).otherwise(F.coalesce(verdict(rules), F.lit(False))).alias("kept"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality-rule measures and verdict of every document."""
    return apply_rules(read_table(spark, folder, "documents"))
