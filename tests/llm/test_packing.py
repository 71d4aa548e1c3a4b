"""Packed sequences: nothing lost, nothing padded, costs balanced."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from quire.llm import packing
from quire.llm.byte_tokens import default_ranks
from tests.llm.conftest import TEXTS


def made_up_pieces(sizes: list[int]) -> list[packing.Piece]:
    return [packing.Piece(i, 0, n, np.arange(n, dtype="<u4") + i) for i, n in enumerate(sizes)]


@pytest.mark.parametrize("seed, docs", [(0, 0), (1, 1), (2, 7), (3, 300), (4, 3_000)])
def test_every_token_lies_in_one_full_sequence(seed, docs, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_DOCS", 500)
    rng = random.Random(seed)
    sizes = [rng.choice((1, rng.randrange(1, 200), rng.randrange(1, 5_000))) for _ in range(docs)]
    found, short = defaultdict(list), []
    for sequence in packing.pack_stream(iter(made_up_pieces(sizes))):
        for piece in sequence:
            found[piece.doc_id].append(piece)
        total = sum(len(piece.ids) for piece in sequence)
        assert 0 < total <= packing.LENGTH and total & (total - 1) == 0
        short += [total] * (total < packing.LENGTH)
    assert sum(short) < packing.LENGTH and len(short) == len(set(short))
    assert len(found) == docs
    for i, pieces in found.items():
        pieces.sort(key=lambda piece: piece.start)
        assert [p.start for p in pieces] == np.cumsum([0, *(len(p.ids) for p in pieces)])[:-1].tolist()
        assert (np.concatenate([p.ids for p in pieces]) == np.arange(sizes[i]) + i).all()


def test_costs_are_balanced_with_at_most_one_cut_a_sequence():
    rng = random.Random(5)
    pieces = made_up_pieces([rng.randrange(1, 700) for _ in range(4_000)])
    sequences, left = packing.pack_block(pieces)
    costs = [sum(packing.cost(len(p.ids)) for p in sequence) for sequence in sequences]
    in_order, _ = packing.fill(pieces, [packing.LENGTH] * len(sequences))
    plain = [sum(packing.cost(len(p.ids)) for p in sequence) for sequence in in_order]
    assert np.std(costs) < np.std(plain) / 2
    assert sum(map(len, sequences)) + len(left) <= len(pieces) + len(sequences)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer folder")
def test_ids_are_those_of_the_tokenizer(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    expected = sorted((i, tokenizer.encode(text or "", add_special_tokens=False).ids + [0]) for i, text in TEXTS)
    rows = packing.pack(docs.dropDuplicates(["doc_id"]), default_ranks()).collect()
    found, ends = defaultdict(list), defaultdict(list)
    for row in sorted(rows, key=lambda r: r["start"]):
        assert row["start"] == len(found[row["doc_id"]])
        found[row["doc_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
    assert sorted(found.items()) == [pair for i, pair in enumerate(expected) if pair not in expected[:i]]
    for row in sorted(rows, key=lambda r: r["offset"]):
        assert row["offset"] == sum(ends[row["sequence_id"]])
        ends[row["sequence_id"]].append(row["length"])
    assert packing.pack(docs.limit(0), default_ranks()).count() == 0
    assert packing.pack(docs, default_ranks()).groupBy("doc_id").sum("length").count() == len(expected) - 1
