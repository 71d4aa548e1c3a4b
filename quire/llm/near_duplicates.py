"""Near-duplicate documents by a multi-index join of min-hash signatures.

Documents are near duplicates if their sets of word shingles (five words, if
not told otherwise) have a Jaccard similarity of at least 0.8.  The work is done on one document per
distinct shingle set:

1. A signature of 32 sixteen-bit symbols stands for each set.  Two sets of
   similarity s differ in about (1 - s) of the symbols.
2. The signature is split into eight chunks.  Two signatures with at most
   ``MAX_ERRORS`` = 15 differing symbols have a chunk with at most one, so
   they share a key among the chunks with any one symbol left out.  No such
   pair is missed; a pair at exactly 0.8 has more errors about once in 10,000.
3. Signatures under the same key are compared in blocks inside the tasks.
   Each document is paired with its nearest neighbour and with a hub, the
   document with most neighbours around; the full shingle sets confirm these
   pairs, which joins most copies into groups.
4. Documents connected by close signatures form a family.  Where a family still
   has several groups, all pairs across them are checked on the full sets
   inside the tasks, and only links that join groups leave.  One minus the
   similarity is a distance, so two documents whose similarities to their
   common hub differ by over 0.2 need no check.

Only components are returned, so copies are never expanded into all pairs.
Null and empty texts have no shingles and are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.components import connected_components
from quire.llm.shingles import CHUNK, SYMBOLS, WORDS, lookup_keys, shingle_set, signature
from quire.operators.store import materialize
from quire.session import shuffle_partitions
from quire.sources.tables import read_table

SHARE = 80  # least intersection, in hundredths of the union
MAX_ERRORS = 15
#: Signatures under one key that a task compares at once; more are dealt out as pairs of blocks.
BLOCK = 10_000
#: Full shingle sets that a task compares at once.
SET_BLOCK = 500
#: Pairs compared in one step.
STEP = 400_000
SYMBOL_COLUMNS = [f"s{i}" for i in range(SYMBOLS // 4)]
#: What a signature brings to the comparison under a key.
MEMBER = ["doc_id", "group", "hub", "to_hub", "n_shingles", *SYMBOL_COLUMNS]
#: Errors up to which a neighbour counts towards a hub.
HUB_ERRORS = 6
#: Rows of document ids that are broadcast, at most (16 bytes each).
BROADCAST_IDS = 2_000_000


def describe(docs: DataFrame, words: int) -> DataFrame:
    """Size, digest, lookup keys and signature of every document's set of ``words``-word shingles.

    Signatures have four symbols in a column.  ``digest`` is null for documents
    without words.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                shingles = shingle_set(text, words)
                if len(shingles):
                    symbols = signature(shingles)
                    out.append((doc_id, len(shingles), digest_of(shingles),
                                lookup_keys(symbols), *symbols.view(np.int64)))
                else:
                    out.append((doc_id, 0, None, None, *[0] * len(SYMBOL_COLUMNS)))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "digest", "keys", *SYMBOL_COLUMNS])

    schema = "doc_id long, n_shingles long, digest string, keys array<long>, " + ", ".join(
        c + " long" for c in SYMBOL_COLUMNS)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(measure, schema)


def later_rows(ends: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of each row in ``first:last`` with every later row of its group."""
    rows = np.arange(first, last)
    counts = ends[first:last] - rows - 1
    left = np.repeat(rows, counts)
    return left, left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts)


def near_rows(rows: dict[str, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of rows under one key with close signatures, and their errors.

    Rows of one group are skipped, as are pairs whose sizes or similarities to
    a common hub rule out the similarity asked for.
    """
    key, cell = rows["key"], rows["cell"]
    change = np.flatnonzero((key[1:] != key[:-1]) | (cell[1:] != cell[:-1])) + 1
    bounds = np.r_[0, change, len(key)]
    ends = np.repeat(bounds[1:], np.diff(bounds))
    symbols = np.stack([rows[c] for c in SYMBOL_COLUMNS], axis=1).view(np.uint16)
    size, group, block, mixed_cell = rows["n_shingles"], rows["group"], rows["block"], rows["mixed_cell"]
    hub, to_hub = rows["hub"], rows["to_hub"]
    totals = np.cumsum(ends - np.arange(len(key)) - 1)
    first = 0
    while first < len(key):
        done = totals[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(totals, done + STEP)))
        i, j = later_rows(ends, first, last)
        first = last
        small, large = np.minimum(size[i], size[j]), np.maximum(size[i], size[j])
        fit = (group[i] != group[j]) & (100 * small >= SHARE * large) & (~mixed_cell[i] | (block[i] != block[j]))
        fit &= (hub[i] != hub[j]) | (np.abs(to_hub[i] - to_hub[j]) <= 1 - SHARE / 100 + 1e-9)
        i, j = i[fit], j[fit]
        errors = np.count_nonzero(symbols[i] != symbols[j], axis=1)
        near = errors <= MAX_ERRORS
        if near.any():
            yield i[near], j[near], errors[near]


def join_labels(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the labels of linked rows; a label is the smallest row reached so far."""
    while True:
        a, b = label[i], label[j]
        if (a == b).all():
            return label
        low = np.minimum(a, b)
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        while (label[label] != label).any():
            label = label[label]


def best_pairs(rows: dict[str, np.ndarray]) -> Iterator[list[np.ndarray]]:
    """For each row with a near one: the nearest, the hub of its key, and its family's first row.

    ``degree`` is the hub's number of neighbours, 0 in pairs of neighbours and
    -1 in pairs that only hold a family together.
    """
    n = len(rows["key"])
    label = np.arange(n)
    nearest = np.full(n, np.iinfo(np.int64).max)
    degree = np.zeros(n, dtype=np.int64)
    for i, j, errors in near_rows(rows):
        label = join_labels(label, i, j)
        np.minimum.at(nearest, i, (errors << 40) | j)
        np.minimum.at(nearest, j, (errors << 40) | i)
        close = errors <= HUB_ERRORS
        degree += np.bincount(i[close], minlength=n) + np.bincount(j[close], minlength=n)
    i = np.flatnonzero(nearest != np.iinfo(np.int64).max)
    if not len(i):
        return
    yield [rows["doc_id"][i], rows["doc_id"][nearest[i] & ((1 << 40) - 1)], nearest[i] >> 40, np.zeros(len(i), np.int64)]
    yield [rows["doc_id"][i], rows["doc_id"][label[i]], np.zeros(len(i), np.int64), np.full(len(i), -1)]
    starts = np.r_[0, np.flatnonzero((rows["key"][1:] != rows["key"][:-1]) | (rows["cell"][1:] != rows["cell"][:-1])) + 1]
    top = np.maximum.reduceat((degree << 32) | np.arange(n), starts)
    hub = np.repeat(top & ((1 << 32) - 1), np.diff(np.r_[starts, n]))[i]
    other = (hub != i) & (degree[hub] > 1)
    yield [rows["doc_id"][i[other]], rows["doc_id"][hub[other]], np.zeros(other.sum(), np.int64), degree[hub[other]]]


def group_links(rows: dict[str, np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Links between different groups, confirmed on the full sets; one per pair of groups is enough."""
    sets = [np.frombuffer(cell, dtype=np.uint64) for cell in rows["shingles"]]
    above: dict[int, int] = {}

    def root(group: int) -> int:
        while group in above:
            group = above[group]
        return group

    links = []
    for i, j, _ in near_rows(rows):
        for part in np.split(np.arange(len(i)), np.flatnonzero(np.diff(i)) + 1):
            row = i[part[0]]
            own, mine = root(rows["group"][row]), sets[row]
            others = [x for x in j[part] if root(rows["group"][x]) != own]
            if not others:
                continue
            joined, sizes = np.concatenate([sets[x] for x in others]), np.array([len(sets[x]) for x in others])
            hits = mine[np.minimum(np.searchsorted(mine, joined), len(mine) - 1)] == joined
            both = np.add.reduceat(hits.astype(np.int64), np.cumsum(sizes) - sizes)
            for x in np.flatnonzero(100 * both >= SHARE * (len(mine) + sizes - both)):
                a, b = root(rows["group"][row]), root(rows["group"][others[x]])
                if a != b:
                    above[max(a, b)] = min(a, b)
                    links.append((rows["doc_id"][row], rows["doc_id"][others[x]]))
    if links:
        yield list(np.array(links, dtype=np.int64).T)


def compare_in_tasks(rows: DataFrame, limit: int, choose, schema: str) -> DataFrame:
    """Run ``choose`` on the rows of each ``key``, several keys at a time.

    A key with over ``limit`` rows is split into blocks, and each pair of blocks
    is a cell that goes to a task of its own.
    """
    spark = rows.sparkSession
    hot = materialize(rows.groupBy("key").count().filter(F.col("count") > limit), "hot-keys")
    names = ["key", "cell", "block", "mixed_cell", *[c for c in rows.columns if c != "key"]]
    rows = (rows.join(hot, "key", "left")
            .withColumn("blocks", F.coalesce(F.ceil(F.col("count") / limit), F.lit(1)).cast("int"))
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("cell", F.least("block", "other") * F.col("blocks") + F.greatest("block", "other"))
            .withColumn("mixed_cell", F.col("block") != F.col("other")))
    outputs = [field.split()[0] for field in schema.split(", ")]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_cells(batches, names):
            for columns in choose(block):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=outputs)

    return (rows.select(names).repartition(shuffle_partitions(spark), "key", "cell")
            .sortWithinPartitions("key", "cell").mapInArrow(compare, schema))


def whole_cells(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Columns of sorted batches, cut so that no cell is split."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in names}
        if held is not None:
            rows = {c: np.concatenate([held[c], rows[c]]) for c in names}
        cut = int(np.argmax((rows["key"] == rows["key"][-1]) & (rows["cell"] == rows["cell"][-1])))
        held = {c: v[cut:] for c, v in rows.items()}
        if cut:
            yield {c: v[:cut] for c, v in rows.items()}
    if held is not None:
        yield held


def similarities(pairs: DataFrame, full_sets: DataFrame) -> DataFrame:
    """Add to each pair its ``similarity`` on the full shingle sets, and whether that makes it a ``link``."""

    @F.pandas_udf("similarity double, link boolean")
    def compare(left: pd.Series, right: pd.Series) -> pd.DataFrame:
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            union = len(a) + len(b) - both
            out.append((both / union, 100 * both >= SHARE * union))
        return pd.DataFrame(out, columns=["similarity", "link"])

    left = full_sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = full_sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", compare("left", "right").alias("s")).select(
        "a", "b", "s.similarity", "s.link")


def digest_of(shingles: np.ndarray) -> str:
    """A name for a set of shingles."""
    return xxhash.xxh3_128_hexdigest(shingles.tobytes())


def shingle_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """Full shingle sets, as bytes, of the documents in ``wanted`` (one column, ``doc_id``)."""

    @F.pandas_udf("n long, digest string, shingles binary")
    def shingled(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(text, words) for text in texts]
        return pd.DataFrame({"n": [len(x) for x in sets], "digest": [digest_of(x) for x in sets],
                             "shingles": [x.tobytes() for x in sets]})

    few = wanted.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    chosen = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(wanted) if few else wanted, "doc_id", "left_semi")
    return chosen.select("doc_id", shingled("text").alias("s")).groupBy("doc_id").agg(
        F.max_by("s.shingles", F.struct("s.n", "s.digest")).alias("shingles"))


def one_set_per_id(measured: DataFrame) -> DataFrame:
    """Give all rows that repeat an id the set with most shingles among them.

    ``own`` tells whether a row's signature is that of the set.
    """
    repeated = materialize(measured.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.struct("n_shingles", "digest")).alias("kept")).filter("rows > 1"), "repeated-ids")
    if repeated.isEmpty():  # the usual case needs no join
        return measured.withColumn("own", F.lit(True))
    joined = measured.join(repeated, "doc_id", "left")
    is_repeated = F.col("kept").isNotNull()
    return joined.withColumns({
        "own": ~is_repeated | F.col("digest").eqNullSafe(F.col("kept.digest")),
        "n_shingles": F.when(is_repeated, F.col("kept.n_shingles")).otherwise(F.col("n_shingles")),
        "digest": F.when(is_repeated, F.col("kept.digest")).otherwise(F.col("digest"))}).drop("rows", "kept")


def near_duplicates(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Near-duplicate component of every document, by shingles of ``words`` words.

    One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest linked document, itself included) and ``kept`` (true for that
    document).  Rows that repeat an id count as one document, with the text that
    has most shingles.
    """
    measured = one_set_per_id(materialize(describe(docs, words), "signatures"))
    columns = ["n_shingles", "keys", *SYMBOL_COLUMNS]
    sets = materialize(measured.filter("own and digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in columns]), "sets")

    alone = sets.withColumns({"group": F.col("doc_id"), "hub": F.col("doc_id"), "to_hub": F.lit(1.0)})
    near = materialize(compare_in_tasks(alone.select(F.explode("keys").alias("key"), *MEMBER), BLOCK, best_pairs,
                                        "a long, b long, errors long, degree long"), "near")
    best = materialize(near.filter("degree >= 0").groupBy("a").agg(
        F.min_by("b", F.when(F.col("degree") == 0, F.struct("errors", "b"))).alias("nearest"),
        F.max_by("b", F.when(F.col("degree") > 0, F.struct("degree", "b"))).alias("hub")), "nearest")
    with_partner = best.select(F.col("a").alias("doc_id"))
    full_sets = materialize(shingle_sets(docs, with_partner, words), "shingles")
    pairs = best.select("a", F.explode(F.array_distinct(F.array("nearest", "hub"))).alias("b")).filter("b is not null")
    compared = materialize(similarities(pairs, full_sets), "compared")
    first_links = compared.filter("link").select("a", "b")

    groups = connected_components(first_links).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    hubs = best.join(compared, (best["a"] == compared["a"]) & (best["hub"] == compared["b"])).select(
        best["a"].alias("doc_id"), "hub", F.col("similarity").alias("to_hub"))
    family = connected_components(near.filter("degree < 0").select("a", "b")).select(
        F.col("node").alias("doc_id"), F.col("component").alias("key"))
    members = materialize(
        sets.drop("keys", "digest").join(family, "doc_id").join(groups, "doc_id", "left").join(hubs, "doc_id", "left")
        .withColumns({"group": F.coalesce("group", "doc_id"), "hub": F.coalesce("hub", "doc_id"),
                      "to_hub": F.coalesce("to_hub", F.lit(1.0))}), "members")
    divided = members.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    rows = members.join(divided, "key", "left_semi").join(full_sets, "doc_id").select("key", *MEMBER, "shingles")
    links = first_links.unionByName(compare_in_tasks(rows, SET_BLOCK, group_links, "a long, b long"))

    component = connected_components(links).withColumnRenamed("node", "first_id")
    classes = sets.select("digest", F.col("doc_id").alias("first_id")).join(component, "first_id", "left").select(
        "digest", F.coalesce("component", "first_id").alias("component_id"))
    found = measured.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("component_id") == F.col("doc_id"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents, by four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4)
