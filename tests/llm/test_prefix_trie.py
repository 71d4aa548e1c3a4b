"""The prefix trie against nested dictionaries."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from quire.llm import prefix_trie

SCHEMA = f"conv_id long, turns {prefix_trie.TURNS}, node string, depth int"


def plain_trie(conversations: list[tuple[int, list[tuple[str, str]]]]) -> list[tuple]:
    """Members of every sequence of first turns, then each node's figures by a walk over its subtree."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    ends: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations:
        ends.setdefault(tuple(turns), []).append(conv_id)
    rows = []
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        childless = [b for b in below if not any(o[:-1] == b for o in members if o)]
        saved = sum((len(members[b]) - 1) * len(b[-1][1].encode().split()) for b in below if b)
        joined = ",".join(map(str, sorted(ends.get(node, []))))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(1 for b in below if len(b) == len(node) + 1), len(childless), saved,
                     hashlib.sha256(joined.encode()).hexdigest()))
    return rows


def order(row: tuple) -> tuple:
    return tuple((x is None, x) for x in row)


def made_up_conversations(seed: int, n: int) -> list[tuple[int, list[tuple[str, str]]]]:
    """Invented chats over few different turns, so that many share a beginning; role and text may be empty."""
    rng = random.Random(seed)
    turns = [("user", "a b c"), ("user", ""), ("", "user a"), ("bot", "yes\x1cno \n ok"), ("bot", "é 中文 x")]
    return [(i * 3_000 - 9_000, rng.choices(turns, weights=(6, 1, 1, 2, 1), k=rng.randrange(6))) for i in range(n)]


def test_figures_equal_a_walk_over_the_tree(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_TOGETHER", 10_000)
    conversations = made_up_conversations(3, 150) + [(5, [("user", "a b c")] * 40), (7, [("user", "long " * 50_000)])]
    table = spark.createDataFrame([(i, turns, "x", 1) for i, turns in conversations], SCHEMA)
    found = [tuple(r) for r in prefix_trie.prefix_trie(table).collect()]
    assert sorted(found, key=order) == sorted(plain_trie(conversations), key=order)


def test_nulls_and_empty_tables(spark):
    table = spark.createDataFrame([(1, None, "x", 1), (2, [], None, None), (3, [(None, None)], "x", 1),
                                   (3, [("", "")], "x", 1)], SCHEMA)
    found = [tuple(r) for r in prefix_trie.prefix_trie(table).collect()]
    assert sorted(found, key=order) == sorted(plain_trie([(1, []), (2, []), (3, [("", "")]), (3, [("", "")])]), key=order)
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0


def test_turns_are_ordered_with_null_first(spark):
    rows = [(1, 2, "b", "z"), (1, None, None, "first"), (1, 0, "a", None), (1, 2, "b", "y"), (1, 0, "a", None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    found = prefix_trie.ordered_turns(table).select(F.expr("transform(turns, t -> concat(t.role, '/', t.text))")).first()[0]
    assert found == ["/first", "a/", "a/", "b/y", "b/z"]
