"""Shards of bounded size by extendible hashing.

A directory maps the leading bits of a document's hash to a shard.  It starts
with one shard for everything; a shard over the byte limit splits on its next
bit, and only that one, until all fit.  Shards therefore differ in the number
of bits they use, small corpora get few shards, and adding documents only ever
splits shards that overflow.

The first ``ID_BITS`` bits come from the document id, the others from the text,
so that different texts under one id can still be parted.  Two cases exceed the
limit, for lack of anything to split: a single document that is larger, and
copies of one row.  Null texts have size zero.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.store import materialize
from quire.sources.tables import read_table

#: Bytes of text in a shard, at most.
MAX_BYTES = 4_000_000
ID_BITS, ALL_BITS = 40, 64
#: Bits beyond the expected depth that one pass over the sizes settles.
SPARE_BITS = 5


def row_bits() -> Column:
    """The bits of a row as a string of 0 and 1."""
    def digits(value: Column, n: int) -> Column:
        return F.substr(F.lpad(F.bin(value), 64, "0"), F.lit(1), F.lit(n))
    return F.concat(digits(F.xxhash64("doc_id"), ID_BITS),
                    digits(F.xxhash64(F.coalesce("text", F.lit(""))), ALL_BITS - ID_BITS))


def settle(rows: DataFrame, above: int, depth: int, max_bytes: int) -> DataFrame:
    """Shard of every ``depth``-bit prefix: its shortest beginning of over ``above`` bits that fits.

    Sizes are summed by prefix before anything else, so the work after that
    follows the number of shards.  ``shard`` is null where even the whole
    prefix is too large.
    """
    fine = (rows.groupBy(F.substr("bits", F.lit(1), F.lit(depth)).alias("prefix"))
            .agg(F.sum("n_bytes").alias("size"), F.min("bits").alias("low"), F.max("bits").alias("high")))
    levels = fine.withColumn("shard", F.explode(F.transform(
        F.sequence(F.lit(above), F.lit(depth)), lambda d: F.substr("prefix", F.lit(1), d))))
    fits = levels.groupBy("shard").agg(F.sum("size").alias("size"), F.min("low").alias("low"),
                                       F.max("high").alias("high")).filter(
        (F.col("size") <= max_bytes) | (F.col("low") == F.col("high")))
    shortest = (levels.select("prefix", "shard").join(fits.select("shard"), "shard")
                .groupBy("prefix").agg(F.min_by("shard", F.length("shard")).alias("shard")))
    return fine.select("prefix").join(shortest, "prefix", "left")


def assign_shards(docs: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Add each document to a shard of at most ``max_bytes`` bytes of text.

    One row per input row: ``doc_id``, ``n_bytes``, ``bits`` and ``shard``, the
    leading bits that the shard's documents share (empty if one shard holds
    everything).
    """
    rows = materialize(docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                                   row_bits().alias("bits")), "shard-sizes")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    above, step = 0, max(1, ceil(log2(max(1.0, total / max_bytes)))) + SPARE_BITS
    assigned = None
    while True:
        depth = min(above + step, ALL_BITS)
        shards = materialize(settle(rows, above, depth, max_bytes), "shard-directory")
        found = rows.withColumn("prefix", F.substr("bits", F.lit(1), F.lit(depth))).join(shards, "prefix").drop("prefix")
        settled = found.filter(F.col("shard").isNotNull())
        assigned = settled if assigned is None else assigned.unionByName(settled)
        if depth == ALL_BITS or shards.filter(F.col("shard").isNull()).isEmpty():
            return assigned
        rows, above = found.filter(F.col("shard").isNull()).drop("shard"), depth + 1


def write_shards(docs: DataFrame, folder: str, max_bytes: int = MAX_BYTES) -> None:
    """Write ``docs`` as Parquet with one folder ``shard=<bits>`` per shard."""
    places = assign_shards(docs, max_bytes).select("doc_id", "bits", "shard").dropDuplicates(["doc_id", "bits"])
    plain = docs.drop("shard", "bits").withColumn("bits", row_bits())
    (plain.join(places, ["doc_id", "bits"]).drop("bits").withColumn("shard", F.concat(F.lit("b"), "shard"))
     .repartition("shard").write.partitionBy("shard").parquet(folder))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document."""
    return assign_shards(read_table(spark, folder, "documents"))
