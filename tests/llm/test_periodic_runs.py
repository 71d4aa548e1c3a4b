"""Periodic runs against a search of all periods and places."""

from __future__ import annotations

import hashlib
import random

import pytest

from quire.llm import periodic_runs
from tests.llm.conftest import TEXTS


def every_run(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Try every period: longest stretches of words that equal the word one period earlier."""
    n, best = len(words), {}
    for period in range(1, n // periodic_runs.REPEATS + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(periodic_runs.MIN_WORDS, periodic_runs.REPEATS * period):
                best.setdefault((start, end), period)
            start = end - period + 1
    return sorted(((a, b - a, p) for (a, b), p in best.items()), key=lambda run: (run[0], run[2]))


def made_up_texts(seed: int) -> list[list[bytes]]:
    """Words of small vocabularies, with planted repetitions, so that runs touch, nest and overlap."""
    rng = random.Random(seed)
    texts = []
    for _ in range(60):
        words = [b"%d" % rng.randrange(rng.choice((1, 2, 3, 9))) for _ in range(rng.randrange(60))]
        if rng.random() < 0.7 and words:
            part = words[rng.randrange(len(words)):][:rng.randrange(1, 9)]
            at = rng.randrange(len(words))
            words[at:at] = (part * 9)[:rng.randrange(1, len(part) * 9 + 1)]
        texts.append(words)
    return texts


@pytest.mark.parametrize("seed", range(8))
def test_runs_equal_a_full_search(seed, monkeypatch):
    monkeypatch.setattr(periodic_runs, "BLOCK_WORDS", (50, 400_000)[seed % 2])
    texts = made_up_texts(seed)
    for words, (runs, collapsed) in zip(texts, periodic_runs.runs_of_texts(texts), strict=True):
        assert runs == every_run(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)


def test_odd_documents(docs):
    found = sorted((r["doc_id"], r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"],
                    r["runs_sha256"], r["collapsed_sha256"]) for r in periodic_runs.run_digests(docs).collect())
    expected = []
    for doc_id, text in TEXTS:
        words = (text or "").encode().split()
        runs = every_run(words[:600]) if len(words) > 600 else every_run(words)
        if len(words) > 600:
            runs = [(0, len(words), 6)]
        lines = "".join("%d,%d,%d\n" % run for run in runs)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        best = max(runs, key=lambda run: run[1] / run[2], default=None)
        expected.append((doc_id, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                         hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest()))
    assert found == sorted(expected)
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0


def test_strongest_run_is_the_first_of_equals(spark):
    runs = [(0, 8, 2), (20, 12, 3), (40, 9, 2), (60, 18, 4)]
    table = spark.createDataFrame([(runs,), ([],)], f"runs array<{periodic_runs.RUN}>")
    found = [r[0] for r in table.select(periodic_runs.strongest(table["runs"])).collect()]
    assert tuple(found[0]) == (40, 9, 2) and found[1] is None
