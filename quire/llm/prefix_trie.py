"""What conversations have in common from their first turn on, as a prefix trie.

Exports of branching chats repeat their common beginning in every branch.  A
node of the trie stands for a distinct sequence of first turns; its counts tell
how often training would read the same turns again, and where branches part.

1. Identical conversations collapse into one weighted sequence with the list of
   conversations that end there, however many copies a conversation has.
2. A sequence is a leaf if no other one begins with it (an anti-join against
   the proper prefixes of all sequences).
3. The prefixes of the weighted sequences are added up by node.  Each node's
   savings count for one owner, the sequence of its smallest member, so sums
   over a subtree are running sums along the sequences.

A turn is known by the hash of its role and text, a node by the chained hash of
its turns, so texts are read once and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.store import materialize
from quire.session import shuffle_partitions

TURNS = "array<struct<role: string, text: string>>"
#: The node without turns.
ROOT = hashlib.sha256(b"").digest()[:16]
#: Members of a node whose ids are joined at once for its hash.
IDS_TOGETHER = 4_096


def ordered_turns(table: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` from a table of single turns.

    Turns are sorted by ``turn``, null first; of equal numbers by role and text.
    """
    return table.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns")).select(
            "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def with_path(conversations: DataFrame) -> DataFrame:
    """Each conversation's nodes from the root on, as ``path``, and the node where it ends, as ``sequence``."""
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for conv_id, turns in zip(rows["conv_id"], rows["turns"]):
                node, path = ROOT, [{"node": ROOT, "parent": None, "words": 0}]
                for turn in turns:
                    role, text = (turn[name].encode("utf-8", "surrogatepass") for name in ("role", "text"))
                    # The role's length keeps role and text apart.
                    step = hashlib.sha256(b"%s%d:%s%s" % (node, len(role), role, text)).digest()[:16]
                    path.append({"node": step, "parent": node, "words": len(text.split())})
                    node = step
                out.append((conv_id, node, path))
            yield pd.DataFrame(out, columns=["conv_id", "sequence", "path"])

    turns = F.transform(F.coalesce("turns", F.array().cast(TURNS)), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    return conversations.select("conv_id", turns.alias("turns")).mapInPandas(
        walk, "conv_id long, sequence binary, path array<struct<node: binary, parent: binary, words: long>>")


def end_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each ``sequence``.

    Ids are joined in short ranges first; a task then feeds the joined ranges
    to the hash one after another, so a sequence with very many copies is never
    held at once.
    """
    ranges = (ends.groupBy("sequence", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("part"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, state = None, None
        for rows in batches:
            done = []
            for sequence, ids in zip(rows["sequence"], rows["ids"]):
                if sequence == last:
                    state.update(b"," + ids.encode())
                    continue
                if last is not None:
                    done.append((last, state.hexdigest()))
                last, state = sequence, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if last is not None:
            yield pd.DataFrame([(last, state.hexdigest())], columns=["node", "ends_sha256"])

    return (ranges.repartition(shuffle_partitions(ends.sparkSession), "sequence")
            .sortWithinPartitions("sequence", "part").select("sequence", "ids")
            .mapInPandas(digest, "node binary, ends_sha256 string"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The prefix trie of ``conversations``: ``conv_id`` and ``turns``, an array of role and text.

    One row per node, the root without turns included.  A node is named by
    ``conv_id``, its smallest member, and ``depth``, its number of turns:
    ``parent_conv_id`` names its parent (null for the root), ``n_convs`` counts
    members, ``n_children`` children and ``n_leaves`` childless nodes of its
    subtree.  ``saved_tokens`` adds up, over the subtree, the words of each
    node's last text times its members but one.  ``ends_sha256`` is the hash of
    the comma-joined ids of conversations that end at the node.

    Null turns count as none, null roles and texts as empty.  Rows that repeat
    a ``conv_id`` are members of their own.  An empty table has no nodes.
    """
    walked = materialize(with_path(conversations), "walked")
    sequences = walked.groupBy("sequence").agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"), F.first("path").alias("path"))
    steps = materialize(sequences.select("sequence", "n", "first", F.posexplode("path").alias("depth", "at")).select(
        "sequence", "n", "first", F.col("depth").cast("long"), "at.*"), "steps")
    ends = steps.filter("node = sequence")
    inner = steps.filter("node <> sequence").select(F.col("node").alias("sequence")).distinct()
    leaves = ends.join(inner, "sequence", "left_anti").select("sequence", F.lit(1).alias("leaf"))

    nodes = materialize(steps.join(leaves, "sequence", "left").groupBy("node").agg(
        F.min(F.struct("first", "sequence")).alias("owner"), F.sum("n").alias("n_convs"),
        F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("words").alias("words"),
        F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves")), "nodes")
    own = nodes.select(F.col("owner.sequence").alias("sequence"), "depth",
                       ((F.col("n_convs") - 1) * F.col("words")).alias("own"))
    deeper = Window.partitionBy("sequence").orderBy(F.col("depth").desc())
    saved = (steps.select("sequence", "depth", "node").join(own, ["sequence", "depth"], "left")
             .withColumn("below", F.sum(F.coalesce("own", F.lit(0))).over(deeper))
             .groupBy("node").agg(F.sum("below").alias("saved_tokens")))
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("owner.first").alias("parent_conv_id"))

    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    found = (nodes.join(saved, "node").join(children, "node", "left")
             .join(end_hashes(walked.select("sequence", "conv_id")), "node", "left").join(parents, "parent", "left"))
    return found.select(
        F.col("owner.first").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
