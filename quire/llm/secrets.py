"""Secrets in text: fixed patterns, plus strings that look random to a character model.

The fixed patterns find assigned passwords and keys, cloud access keys and long
hexadecimal strings.  Two first-order Markov models add what has no fixed form:
one is trained on random strings, one on the ordinary runs of the corpus: words,
numbers, dates, paths and rulers.  A run
of key characters is a secret if the random model explains its characters far
better, by the ratio of the two likelihoods.

Everything runs as column expressions in one pass over the texts.  Positions
are code points from 0, ends exclusive.  Null texts count as empty and have no
secrets.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources.tables import read_table

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KEY_RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

MIN_ASSIGNED = 6
KINDS = ("assign", "access", "hex", "random")
MASK = "[secret]"

#: Runs of key characters that train the model of ordinary text; longer ones are counted in pieces.
ORDINARY_RUN = r"[A-Za-z0-9+/_=-]{6,200}"
RANDOM_STRINGS = 5_000
#: Dates and numbers that are ordinary in any corpus.
DAYS = 10_000
#: Characters that join words to paths and names, and how many words come to one that is joined.
JOINTS, JOINED = "/=_+-", 100
#: One of so many words also stands in a name like "thisName" or "OtherName".
CAPPED = 5
#: Part of each transition rate that comes from how common the second character is overall.
SHARED = 0.2
#: Natural-log likelihood ratio from which a run counts as random.
MIN_RATIO = 12.0

#: Key characters lie between "+" and "z" in ASCII.
FIRST, WIDTH = ord("+"), ord("z") - ord("+") + 1


def training_strings(docs: DataFrame) -> DataFrame:
    """Labelled samples: random strings, and the ordinary runs of all documents.

    Random strings are hashes in the usual spellings (base64, upper and lower
    case hexadecimal).  What the fixed patterns find is not ordinary.  Dates,
    numbers, rulers, joints between words and names written in one word with
    capitals are added, as a corpus may hold very few of them.  Columns ``string``, ``is_random`` and ``times``.
    """
    spark = docs.sparkSession
    rest = F.regexp_replace("text", f"(?:{ASSIGN})|{ACCESS}|{HEX}", " ")
    runs = docs.select(F.explode(F.regexp_extract_all(rest, F.lit(ORDINARY_RUN), F.lit(0))).alias("string"))
    edges = [F.struct(edge.alias("string"), F.ceil(F.col("times") / JOINED).alias("times")) for c in JOINTS
             for edge in (F.concat(F.lit(c), F.left("string", F.lit(1))), F.concat(F.right("string", F.lit(1)), F.lit(c)))]
    # A word after itself has the usual ends and beginnings of words at the joint.
    name = F.when(F.col("string").rlike("^[A-Za-z][a-z]+$"), F.concat(F.lower("string"), F.initcap("string")))
    edges.append(F.struct(name.alias("string"), F.ceil(F.col("times") / CAPPED).alias("times")))
    day = F.date_add(F.lit("2000-01-01").cast("date"), F.col("id").cast("int"))
    dates = [F.date_format(day, f) for f in ("yyyy-MM-dd-", "/yyyy/MM/dd/", "-yyyyMMdd-", "_yyyyMMdd_")]
    figures = F.explode(F.array(*dates, F.xxhash64("id").cast("string")))
    rulers = spark.createDataFrame([(c * 200,) for c in JOINTS], "string string")
    digest = F.sha2(F.col("id").cast("string"), 256)
    spelled = F.explode(F.array(F.base64(F.unhex(digest)), F.upper(digest), digest))
    ordinary = (runs.groupBy("string").agg(F.count(F.lit(1)).alias("times"))
                .select(F.inline(F.array(F.struct("string", "times"), *edges)))
                .unionByName(spark.range(DAYS).select(figures.alias("string")).unionByName(rulers)
                             .withColumn("times", F.lit(1).cast("long"))))
    return ordinary.withColumn("is_random", F.lit(False)).unionByName(
        spark.range(RANDOM_STRINGS).select(spelled.alias("string"), F.lit(1).cast("long").alias("times"),
                                           F.lit(True).alias("is_random")))


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, random against ordinary.

    The result has one number per pair of key characters, whatever the number
    of samples.
    """
    n = F.length("string")
    pairs = (samples.filter(n >= 2)
             .select("is_random", "times", F.explode(F.transform(
                 F.sequence(F.lit(1), n - 1), lambda i: pair_index(F.substr("string", i, F.lit(2))))).alias("pair"))
             .filter(F.col("pair").between(0, WIDTH * WIDTH - 1))
             .groupBy("is_random", "pair").agg(F.sum("times").alias("times")))
    counts = {kind: [0] * (WIDTH * WIDTH) for kind in (True, False)}
    for row in pairs.collect():  # at most two rows per character pair
        counts[row["is_random"]][row["pair"]] = row["times"]
    random, ordinary = transition_rates(counts[True]), transition_rates(counts[False])
    return [log(a / b) for a, b in zip(random, ordinary)]


def transition_rates(counts: list[int]) -> list[float]:
    """Probability of each second character after each first one.

    Pairs that the samples lack stay possible, since a corpus in some languages
    says little about names in others.
    """
    total = sum(counts)
    overall = [(sum(counts[c::WIDTH]) + 1) / (total + WIDTH) for c in range(WIDTH)]
    after = [sum(counts[r * WIDTH:(r + 1) * WIDTH]) for r in range(WIDTH)]
    return [(1 - SHARED) * (n + overall[i % WIDTH]) / (after[i // WIDTH] + 1) + SHARED * overall[i % WIDTH]
            for i, n in enumerate(counts)]


def pair_index(pair: Column) -> Column:
    """Place of a two-character string in the table of pairs."""
    return (F.ascii(pair) - FIRST) * WIDTH + F.ascii(F.substr(pair, F.lit(2), F.lit(1))) - FIRST


def likelihood_ratio(string: Column, ratios: list[float]) -> Column:
    """Summed log-likelihood ratio of a string of key characters."""
    table = F.split(F.lit(",".join(f"{r:.6g}" for r in ratios)), ",").cast("array<double>")
    return F.aggregate(F.sequence(F.lit(1), F.length(string) - 1), F.lit(0.0),
                       lambda total, i: total + F.get(table, pair_index(F.substr(string, i, F.lit(2)))))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Matches of ``pattern``, left to right: start, end and the text of ``group``.

    The stretches between the matches give the positions.
    """
    gaps = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    rows = F.arrays_zip(F.slice(gaps, 1, F.size(whole)).alias("gap"), whole.alias("whole"), part.alias("part"))
    empty = F.array().cast("array<struct<start:int,end:int,part:string>>")
    placed = F.aggregate(
        rows, F.struct(F.lit(0).alias("at"), empty.alias("found")),
        lambda state, m: F.struct(
            (state["at"] + F.length(m["gap"]) + F.length(m["whole"])).alias("at"),
            F.concat(state["found"], F.array(F.struct(
                (state["at"] + F.length(m["gap"])).alias("start"),
                (state["at"] + F.length(m["gap"]) + F.length(m["whole"])).alias("end"),
                m["part"].alias("part")))).alias("found")))["found"]
    return F.when(text.rlike(pattern), placed).otherwise(empty)


def scan(docs: DataFrame, ratios: list[float], min_ratio: float = MIN_RATIO) -> DataFrame:
    """Add ``found``: the secrets of every text as (start, kind, end), in order of place.

    ``kind`` is an index into ``KINDS``.  Random strings that touch a fixed
    pattern's match are left out; overlapping matches of the fixed patterns all
    stay.  Columns named ``found`` are replaced, all others kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def spans(found: Column, kind: int) -> Column:
        return F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    assigned = F.filter(matches(text, ASSIGN, 2), lambda m: F.length(m["part"]) >= MIN_ASSIGNED)
    fixed = F.concat(spans(assigned, 0), spans(matches(text, ACCESS), 1), spans(matches(text, HEX), 2))
    runs = F.filter(matches(text, KEY_RUN), lambda m: likelihood_ratio(m["part"], ratios) >= min_ratio)
    steps = docs.withColumn("found", F.struct(fixed.alias("fixed"), spans(runs, 3).alias("random")))
    apart = F.filter("found.random", lambda r: ~F.exists(
        "found.fixed", lambda f: (f["start"] < r["end"]) & (r["start"] < f["end"])))
    return steps.withColumn("found", F.sort_array(F.concat("found.fixed", apart)))


def listed(found: Column) -> Column:
    """Secrets as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, found: Column) -> Column:
    """``text`` with every secret replaced by a fixed mask; overlapping ones share one."""
    state = F.aggregate(
        found, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda done, s: F.struct(
            F.when(s["start"] < done["at"], done["out"]).otherwise(
                F.concat(done["out"], F.substr(text, done["at"] + 1, s["start"] - done["at"]), F.lit(MASK))).alias("out"),
            F.greatest(done["at"], s["end"]).alias("at")))
    rest = F.concat(state["out"], F.substr(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(found) > 0, rest).otherwise(text)


def secret_report(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """One row per document: counts of each fixed kind, a hash of those spans, and all spans."""
    found = scan(docs.select("doc_id", "text"), ratios).select("doc_id", "found")
    fixed = F.filter("found", lambda s: s["kind"] < 3)
    kinds = F.transform("found", lambda s: s["kind"])
    count = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias("n_" + KINDS[k]) for k in range(3)]
    return found.select("doc_id", *count, F.sha2(listed(fixed), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with a character model trained on the same corpus."""
    docs = read_table(spark, folder, "documents")
    return secret_report(docs, train_ratios(training_strings(docs)))
