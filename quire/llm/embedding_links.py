"""Near-duplicate embeddings through a pivot-permutation index.

Reference points (pivots) are drawn from the vectors.  Each vector is described
by its nearest pivots in order.  The first half of them are the inverted lists
that it enters.  Two vectors that meet in a list are candidates if their whole
descriptions share at least ``MIN_SHARED`` pivots, and the cosine of candidates,
in double precision, decides.  Counting shared pivots takes the same time
whatever the length of the vectors.  The more pivots there are, the longer the
descriptions, so that close vectors keep meeting as a table grows.  Among random
vectors of 64 numbers, over 99 % of pairs at a cosine of 0.9 become candidates
with 16 to 100,000 pivots.

Equal vectors are merged first, so copies cost nothing.  Lists are compared
block by block inside the tasks; pairs are counted there and only the links
that hold components together leave.

Vectors that are null, all zero, or hold a null or non-finite number are linked
with nothing.  Vectors of different lengths are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.components import connected_components
from quire.operators.store import materialize
from quire.session import shuffle_partitions
from quire.sources.tables import read_table

MIN_COSINE = 0.9
#: Lists that each vector enters, at least; one more for each doubling of the pivots beyond 256.
NAMED = 6
#: Pivots that the descriptions of two candidates share, at least.
MIN_SHARED = 3
#: Vectors per pivot, about.
LIST_LENGTH = 200
#: Numbers in all pivots together, at most, as every task holds them (64 MB).
PIVOT_NUMBERS = 8_000_000
#: Numbers in a matrix that a task works on at once.
STEP = 2_000_000
#: Vectors of one list that a task compares at once; longer lists are dealt out as pairs of blocks.
BLOCK = 2_000


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct vectors that have a direction.

    ``h1`` and ``h2`` identify the vector, ``id`` is the smallest id that has
    it and ``copies`` the number of ids.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.select("vec_id", "embedding").filter(
        F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0)).groupBy("vec_id").agg(
        F.min("embedding").alias("embedding"))
    return kept.groupBy(*digests()).agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"),
                                        F.first("embedding").alias("v"))


def digests() -> list:
    """Two independent hashes of a vector, forwards and backwards."""
    return [F.xxhash64("embedding").alias("h1"), F.xxhash64(F.reverse("embedding")).alias("h2")]


def unit_rows(cells: pd.Series) -> np.ndarray:
    """Matrix of unit vectors; scaling by the largest part first keeps the length finite."""
    rows = np.stack(cells.to_numpy()).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """Unit pivots by vector length, with the number of the first one.

    The pivots are the vectors whose ids have the smallest hashes.  Their
    number follows the number of vectors until they hold ``PIVOT_NUMBERS`` numbers.
    """
    pivots, first = {}, 0
    for row in vectors.groupBy(F.size("v").alias("width")).count().collect():  # one row per vector length
        n = min(max(16, PIVOT_NUMBERS // row["width"]), max(16, row["count"] // LIST_LENGTH))
        chosen = (vectors.filter(F.size("v") == row["width"]).orderBy(F.xxhash64("id")).limit(n)
                  .select("v").toPandas())
        pivots[row["width"]] = first, unit_rows(chosen["v"])
        first += len(chosen)
    return pivots


def lists_for(n_pivots: int) -> int:
    """How many lists each vector enters when there are ``n_pivots`` pivots."""
    return min(n_pivots, NAMED + max(0, (n_pivots - 1).bit_length() - 8))


def nearest_pivots(units: np.ndarray, points: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` nearest ``points`` of each unit vector, nearest first."""
    out = []
    for part in np.array_split(units, max(1, len(units) * len(points) // STEP)):
        distance = -(part @ points.T)
        top = np.argpartition(distance, n - 1, axis=1)[:, :n]
        order = np.take_along_axis(distance, top, axis=1).argsort(axis=1, kind="stable")
        out.append(np.take_along_axis(top, order, axis=1))
    return np.concatenate(out)


def as_marks(pivots: np.ndarray) -> np.ndarray:
    """Each row's set of pivots as bits in 64-bit words.

    There are at least as many bits as the square of a row's length, so two
    unrelated rows share about one by chance.
    """
    words = -(-pivots.shape[1] ** 2 // 64)
    marks = np.zeros((len(pivots), words), dtype=np.uint64)
    for column in pivots.T:
        bit = column % (64 * words)
        marks[np.arange(len(pivots)), bit // 64] |= np.uint64(1) << (bit % 64).astype(np.uint64)
    return marks


def describe(vectors: DataFrame, pivots: dict[int, tuple[int, np.ndarray]]) -> DataFrame:
    """Add ``named``, the lists that each vector enters, and ``marks``, its whole description."""

    @F.pandas_udf("named array<int>, marks array<long>")
    def nearest(cells: pd.Series) -> pd.DataFrame:
        named, marks = np.empty(len(cells), dtype=object), np.empty(len(cells), dtype=object)
        widths = cells.map(len).to_numpy()
        for width in np.unique(widths):
            first, points = pivots[width]
            place = np.flatnonzero(widths == width)
            lists = lists_for(len(points))
            near = nearest_pivots(unit_rows(cells.iloc[place]), points, min(len(points), 2 * lists))
            named[place] = list((near[:, :lists] + first).astype(np.int32))
            marks[place] = list(as_marks(near).view(np.int64))
        return pd.DataFrame({"named": named, "marks": marks})

    return vectors.withColumn("near", nearest("v")).select(*vectors.columns, "near.named", "near.marks")


def inverted_lists(described: DataFrame) -> DataFrame:
    """One row per vector and pivot it names, dealt out to cells of bounded size.

    A list with over ``BLOCK`` vectors is split into blocks, and each pair of
    blocks is a cell.
    """
    rows = described.withColumn("pivot", F.explode("named"))
    lengths = described.select(F.explode("named").alias("pivot")).groupBy("pivot").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    return (rows.join(lengths, "pivot")
            .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("other", "blocks"))


def first_shared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest pivot that each pair of rows shares."""
    first = np.full(len(left), np.iinfo(np.int32).max)
    for pivot in left.T:
        first = np.where((right == pivot[:, None]).any(axis=1), np.minimum(first, pivot), first)
    return first


def smallest_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest row that each of ``n`` rows reaches over the links ``i`` to ``j``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        after = label.copy()
        np.minimum.at(after, i, low)
        np.minimum.at(after, j, low)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def close_pairs(marks: np.ndarray, units: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row in ``left`` and one in ``right`` that share enough pivots and are close."""
    needed = min(MIN_SHARED, int(np.bitwise_count(marks[left[0]]).sum()))
    shared = np.zeros((len(left), len(right)), dtype=np.uint8)
    for word in marks.T:
        shared += np.bitwise_count(word[left, None] & word[right])
    i, j = np.nonzero(shared >= needed)
    if 16 * len(i) > shared.size:  # one product of matrices is faster than many single ones
        cosine = (units[left] @ units[right].T)[i, j]
    else:
        cosine = np.einsum("ij,ij->i", units[left[i]], units[right[j]])
    close = cosine >= MIN_COSINE
    return left[i[close]], right[j[close]]


def cell_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links inside one cell: per vector its linked ids and one link towards its group.

    A pair may meet in several lists and counts in the first only.
    """
    pivot, low, high = (int(rows[c].iloc[0]) for c in ("pivot", "low", "high"))
    rows = rows.sort_values("id", kind="stable", ignore_index=True)
    ids, copies, block = (rows[c].to_numpy() for c in ("id", "copies", "block"))
    names, units, found = np.stack(rows["named"].to_numpy()), unit_rows(rows["v"]), []
    marks = np.stack(rows["marks"].to_numpy()).view(np.uint64)
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    for part in np.array_split(left, min(len(left), 1 + len(left) * len(right) // STEP)) if len(left) and len(right) else []:
        i, j = close_pairs(marks, units, part, right)
        if low == high:
            i, j = i[i < j], j[i < j]
        counted = first_shared(names[i], names[j]) == pivot
        found.append((i[counted], j[counted]))
    if not found:
        return pd.DataFrame({"a": [], "b": [], "n": []}, dtype=np.int64)
    i, j = (np.concatenate(side) for side in zip(*found))
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    linked = np.flatnonzero(links)
    return pd.DataFrame({"a": ids[linked], "b": ids[smallest_reachable(len(ids), i, j)[linked]],
                         "n": links[linked].astype(np.int64)})


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Links and components of vectors with a cosine of at least ``MIN_COSINE``.

    One row per input row: ``vec_id``, ``n_links`` (other ids linked directly),
    ``component_id`` (smallest id reachable, itself included) and ``kept``.
    Rows that repeat an id count as one vector, the smallest of them by its numbers.
    """
    spark = vectors.sparkSession
    distinct = materialize(usable(vectors), "vectors")
    described = describe(distinct.select("id", "copies", "v"), choose_pivots(distinct))
    cells = inverted_lists(materialize(described, "pivot-names")).repartition(
        shuffle_partitions(spark), "pivot", "low", "high")
    links = materialize(cells.groupBy("pivot", "low", "high").applyInPandas(cell_links, "a long, b long, n long"),
                        "vector-links")
    component = connected_components(links.select("a", "b")).withColumnRenamed("node", "id")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = distinct.select("h1", "h2", "id", "copies").join(counts, "id", "left").join(component, "id", "left").select(
        "h1", "h2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    found = vectors.select("vec_id", *digests()).join(groups, ["h1", "h2"], "left")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("component_id") == F.col("vec_id"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return near_vectors(read_table(spark, folder, "embeddings"))
