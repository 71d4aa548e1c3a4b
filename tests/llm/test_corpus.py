"""Mixing, sharding, the quality model and the whole pipeline on small invented corpora."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from quire.llm import additive_model, mixing, quality_model, sharding


def test_pattern_stays_within_one_block():
    weights = [1, 7, 13, 29, 50]
    slots = mixing.pattern(weights)
    served, period = Counter(), sum(weights)
    assert len(slots) == period
    for source, block, slot in slots:
        assert block == served[source]
        served[source] += 1
        assert all(abs(served[i] - w * (slot + 1) / period) < 1 for i, w in enumerate(weights))
    assert mixing.pattern([]) == []


def test_every_document_gets_one_place(spark, docs):
    rng = random.Random(1)
    rows = [(i, "x" * rng.randrange(200), None if i % 10 == 0 else "hot" if i % 3 else f"s{i % 4}") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("hot", 2), ("s0", 1), (None, 1)], "source string, weight int")
    places = mixing.mix(table, weights, block_chars=1000).collect()
    assert sorted(r["doc_id"] for r in places) == list(range(3000))
    blocks = defaultdict(int)
    for r in places:
        blocks[r["source"], r["block"]] += r["n_chars"]
    assert max(blocks.values()) < 1200
    slots = {(r["source"], r["block"]): r["slot"] for r in places}
    first = sorted((slot, source) for (source, _), slot in slots.items() if slot < 40)
    assert Counter(source for _, source in first) == {"hot": 20, "s0": 10, None: 10}
    assert max(slots[k] for k in slots if k[0] in ("hot", "s0", None)) < min(slots[k] for k in slots if k[0] == "s1")
    assert mixing.mix(docs).count() == docs.count() and mixing.mix(docs.limit(0)).count() == 0


def test_shards_fit_and_split_only_where_needed(spark, docs, tmp_path):
    rng = random.Random(2)
    rows = [(i, "y" * rng.randrange(100)) for i in range(2000)] + [(7, "z" * i) for i in range(300)] + [(9999, "b" * 5000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sharding.assign_shards(table, 2000).collect()
    assert len(found) == len(rows)
    size, count = Counter(), Counter()
    for r in found:
        assert r["bits"].startswith(r["shard"])
        size[r["shard"]] += r["n_bytes"]
        count[r["shard"]] += 1
    assert all(n <= 2000 or count[s] == 1 for s, n in size.items())
    assert not any(a != b and b.startswith(a) for a in size for b in size)
    parents = Counter()
    for shard, n in size.items():
        for depth in range(len(shard)):
            parents[shard[:depth]] += n
    assert all(n > 2000 for n in parents.values())
    assert sharding.assign_shards(docs.limit(0)).count() == 0
    sharding.write_shards(docs, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == docs.count()


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(4)
    x = rng.uniform(-1, 1, (4000, 3))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(float)
    model = additive_model.fit(x[:3000], y[:3000])
    assert ((model.scores(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.95
    assert additive_model.fit(x[:0], y[:0]).scores(x[:2]).tolist() == [0.5, 0.5]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Invented documents of good and bad quality, with copies and a made-up secret."""
    rng = random.Random(6)
    words = ["the", "of", "and", "river", "stone", "light", "walks", "under", "a", "bridge", "every", "morning"]
    rows, labels = [], []
    for i in range(600):
        good = i % 4 > 0
        text = ". ".join(" ".join(rng.choices(words, k=9)).capitalize() for _ in range(12)) + "."
        text = text if good else text.upper().replace(" ", "$$$ ")
        rows.append((i, text, "en", f"s{i % 3}", len(text)))
        labels.append((i, int(good), 0))
    secret = rows[1][1] + " token = 0123456789abcdef0123456789abcdef"  # made up
    rows += [(600, secret, "en", "s1", len(secret)), (601, rows[2][1], "en", "s2", 5), (601, rows[2][1], "en", "s2", 5),
             (602, None, None, None, None), (603, "", "en", "s0", 0)]
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(folder / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def test_held_out_documents_are_scored_right(spark, corpus):
    found = quality_model.document_quality(spark, corpus).collect()
    assert len(found) == 605
    held = [r for r in found if r["held_out"] and r["doc_id"] < 600]
    assert len(held) > 100
    assert np.mean([r["predicted"] == int(r["doc_id"] % 4 > 0) for r in held]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in found)


def test_pipeline_drops_masks_and_encodes(spark, corpus):
    docs = spark.read.parquet(corpus + "/documents.parquet")
    columns = docs.columns
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus)
        assert docs.columns == columns
        docs = corpus_pipeline.materialize(docs, "stage")
        sizes.append(docs.count())
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert {i for i in kept if i < 600} == {i for i in range(600) if i % 4}
    assert 600 not in kept and 601 not in kept
    tokens = corpus_pipeline.run(spark, corpus)
    assert tokens.count() == sizes[-1] and tokens.filter("not exact").isEmpty()


def test_tokens_keep_the_mixture_order_whatever_the_order_of_files(spark):
    rows = [(i, "some words " * (i % 50 * 40), "en", f"s{i % 3}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    places = {r["doc_id"]: (r["slot"], r["rank"]) for r in mixing.mix(docs).collect()}
    found = corpus_pipeline.encode_tokens(spark, docs.repartition(7, "doc_id"), "").collect()
    assert [r["doc_id"] for r in found] == sorted(places, key=places.get)
    assert all((r["slot"], r["rank"]) == places[r["doc_id"]] for r in found)
