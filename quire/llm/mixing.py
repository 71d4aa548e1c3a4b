"""Interleave sources so that every stretch of a corpus has the target mixture.

Each source's documents are packed into blocks of equal text volume.  A source
of weight w in a period of Q slots must place its k-th block between slots
``floor((k - 1) Q / w)`` (release) and ``ceil(k Q / w)`` (deadline).  Serving the
released block with the earliest deadline in every slot keeps each source less
than one block away from its exact share at all times.  The pattern repeats
every Q slots, so only one period is ever worked out, from the weights alone;
documents find their slot by arithmetic.

Every document appears exactly once.  A source that runs out leaves its slots
empty and the others carry on in their proportions.  Null sources form a source
of their own; empty texts take no room.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.operators.store import materialize
from quire.sources.tables import read_table

#: Characters in one block.
BLOCK_CHARS = 100_000
#: Slots in the repeating pattern, about; at least one per source.
PERIOD = 1_000
#: Documents per bucket when running sums are taken in parallel.
BUCKET_DOCS = 1_000


def pattern(weights: list[int]) -> list[tuple[int, int, int]]:
    """Slots of one period as (source index, block number from 0, slot).

    Earliest deadline first among released blocks; the weights add up to the
    number of slots.
    """
    period = sum(weights)
    waiting = [(0, -(-period // w), i, 0) for i, w in enumerate(weights) if w > 0]  # release, deadline, source, block
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []
    slots = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, deadline, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, source, block))
        _, source, block = heapq.heappop(ready)
        slots.append((source, block, slot))
        if block + 1 < weights[source]:
            w, k = weights[source], block + 1
            heapq.heappush(waiting, (k * period // w, -(-(k + 1) * period // w), source, k))
    return slots


def tempered_weights(volumes: DataFrame, exponent: float = 0.5, period: int = PERIOD) -> DataFrame:
    """Integer weights proportional to a power of each source's volume.

    An exponent below one lifts small sources above their natural share.
    """
    power = F.pow(F.greatest(F.col("volume"), F.lit(1)), F.lit(exponent))
    total = volumes.agg(F.sum(power).alias("total"))
    return volumes.join(F.broadcast(total)).select(  # one row
        "source", F.greatest(F.lit(1), F.round(power / F.col("total") * period)).cast("int").alias("weight"))


def mix(docs: DataFrame, weights: DataFrame | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Give every document its place in the mixture.

    ``weights`` has one row per source with an integer ``weight``; without it
    the weights are tempered volumes.  A source without a weight comes after
    all others.  Returns ``doc_id``, ``source``, ``n_chars``, ``block`` (number
    within the source), ``slot`` (place of the block among all blocks) and
    ``rank`` (order inside the block).
    """
    spark = docs.sparkSession
    sized = materialize(docs.select(
        "doc_id", F.col("source").cast("string").alias("source"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"), F.xxhash64("doc_id").alias("rank")), "sizes")
    volumes = sized.groupBy("source").agg(F.sum("n_chars").alias("volume"))
    rows = (weights if weights is not None else tempered_weights(volumes)).orderBy("source").collect()  # one per source
    period = max(1, sum(r["weight"] for r in rows))
    slots = spark.createDataFrame(
        [(rows[i]["source"], block, slot, rows[i]["weight"]) for i, block, slot in pattern([r["weight"] for r in rows])],
        "source string, turn int, first_slot long, weight int")

    largest = sized.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    buckets = max(1, largest // BUCKET_DOCS)
    sized = sized.withColumn("bucket", F.pmod(F.shiftrightunsigned("rank", 16), F.lit(buckets)))
    by_bucket = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sized.groupBy("source", "bucket").agg(F.sum("n_chars").alias("in_bucket")).select(
        F.col("source").alias("of"), F.col("bucket").alias("nth"),
        F.coalesce(F.sum("in_bucket").over(by_bucket), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source", "bucket").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sized.withColumn("inner", F.coalesce(F.sum("n_chars").over(inside), F.lit(0)))
              .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("nth")))
              .select("doc_id", "source", "n_chars", "rank",
                      F.floor((F.col("before") + F.col("inner")) / block_chars).alias("block")))
    slots = slots.withColumnRenamed("source", "of")
    turn = F.pmod(F.col("block"), F.col("weight"))
    return (placed.join(F.broadcast(slots.select("of", "weight").distinct()),  # one row per source
                        F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
            .join(F.broadcast(slots.drop("weight")),  # one row per slot of the period
                  F.col("source").eqNullSafe(F.col("of")) & (F.col("turn") == turn), "left")
            .select("doc_id", "source", "n_chars", "block",
                    F.coalesce(F.floor(F.col("block") / F.col("weight")) * period + F.col("first_slot"),
                               F.lit(2 ** 62) + F.col("block")).alias("slot"), "rank"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a mixture that favours small sources."""
    return mix(read_table(spark, folder, "documents"))
