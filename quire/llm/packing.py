"""Training sequences of equal length, packed from documents so that they cost about the same.

A step of training waits for its slowest sequence.  Attention makes a sequence
of one long document dearer than one of many short ones, so sequences are
balanced by estimated cost, a linear part plus a quadratic one for each piece,
and not by length alone.

Documents longer than a sequence fill whole sequences first.  What is left of
each document goes, longest first, to the cheapest sequence that has room for
all of it.  Pieces that fit nowhere whole are cut to fill the gaps, so every
sequence is full.  What remains after a block of documents joins the next block;
what remains at the end of a partition is laid out in sequences whose lengths
are powers of two, which need no padding.

A task encodes and packs the documents it reads, a block at a time.  Nothing is
shuffled, and a task that runs again gives a packing of the same documents under
the same sequence numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.byte_tokens import default_ranks, encode_text, load_encoding
from quire.sources.tables import read_table

#: Tokens in a sequence, and the id that ends a document.
LENGTH, END_ID = 1024, 0
#: Model width for the cost estimate: attention over n tokens costs n / (6 * width) of the linear part.
WIDTH = 1024
#: Documents and tokens that are packed together, at most (one document may have more).
BLOCK_DOCS, BLOCK_TOKENS = 4_096, 4_000_000


class Piece(NamedTuple):
    """Consecutive tokens of one document."""

    doc_id: int
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """The first ``length`` tokens and the others."""
        return self._replace(ids=self.ids[:length]), self._replace(start=self.start + length, ids=self.ids[length:])


def cost(length: int, width: int = WIDTH) -> float:
    """Estimated cost of a piece in units of one token without attention."""
    return length * (1 + length / (6 * width))


def fill(pieces: list[Piece], rooms: list[int]) -> tuple[list[list[Piece]], list[Piece]]:
    """Lay pieces one after another into rooms of the given lengths, cutting them at the ends."""
    pieces, placed = pieces[::-1], []
    for room in rooms:
        placed.append([])
        while room and pieces:
            piece = pieces.pop()
            if len(piece.ids) > room:
                piece, rest = piece.cut(room)
                pieces.append(rest)
            placed[-1].append(piece)
            room -= len(piece.ids)
    return placed, pieces[::-1]


def pack_block(pieces: list[Piece], length: int = LENGTH) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences of ``length`` tokens from ``pieces``, and what is left: fewer tokens than a sequence."""
    sequences, rests = [], []
    for piece in pieces:
        while len(piece.ids) >= length:
            full, piece = piece.cut(length)
            sequences.append([full])
        if len(piece.ids):
            rests.append(piece)
    n = sum(len(piece.ids) for piece in rests) // length
    if not n:
        return sequences, rests
    room, costs, unfit = np.full(n, length), np.zeros(n), []
    balanced: list[list[Piece]] = [[] for _ in range(n)]
    for piece in sorted(rests, key=lambda p: (-len(p.ids), p.doc_id, p.start)):
        size = len(piece.ids)
        cheapest = int(np.argmin(np.where(room >= size, costs, np.inf)))
        if room[cheapest] < size:
            unfit.append(piece)
            continue
        balanced[cheapest].append(piece)
        room[cheapest] -= size
        costs[cheapest] += cost(size)
    gaps = np.argsort(-room, kind="stable")
    fillings, left = fill(unfit, room[gaps].tolist())
    for i, filling in zip(gaps, fillings):
        balanced[i] += filling
    return sequences + balanced, left


def powers_of_two(n: int) -> list[int]:
    """The powers of two that add up to ``n``, largest first."""
    return [1 << k for k in range(n.bit_length() - 1, -1, -1) if n >> k & 1]


def pack_stream(pieces: Iterator[Piece], length: int = LENGTH) -> Iterator[list[Piece]]:
    """Sequences for a stream of whole documents, in bounded memory."""
    block, tokens = [], 0
    for piece in pieces:
        block.append(piece)
        tokens += len(piece.ids)
        if len(block) >= BLOCK_DOCS or tokens >= BLOCK_TOKENS:
            sequences, block = pack_block(block, length)
            tokens = sum(len(p.ids) for p in block)
            yield from sequences
    sequences, left = pack_block(block, length)
    yield from sequences
    yield from fill(left, powers_of_two(sum(len(p.ids) for p in left)))[0]


def pack(docs: DataFrame, ranks_file: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Encode all documents and pack them into sequences of at most ``length`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of its document before
    it), ``length``, ``doc_tokens`` (with the end id), ``sequence_id``,
    ``offset`` in the sequence, and ``ids`` as little-endian unsigned 32-bit
    integers.  Null and empty texts are a document of the end id alone; rows
    that repeat an id are packed one by one; other columns are ignored.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[Piece]:
        encoding, end = load_encoding(ranks_file), np.array([end_id], dtype="<u4")
        for rows in batches:
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                ids = np.r_[np.frombuffer(encode_text(encoding, text), dtype="<u4"), end]
                yield Piece(doc_id, 0, len(ids), ids)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, rows, tokens = TaskContext.get().partitionId() << 32, [], 0
        for number, sequence in enumerate(pack_stream(encode(batches), length)):
            offset = 0
            for piece in sequence:
                rows.append((piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, first + number, offset,
                             piece.ids.tobytes()))
                offset += len(piece.ids)
            tokens += offset
            if tokens >= BLOCK_TOKENS // 4:
                yield pd.DataFrame(rows, columns=names)
                rows, tokens = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(place, ", ".join(f"{name} long" for name in names[:-1]) + ", ids binary")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of every piece of every document in its training sequence."""
    pieces = pack(read_table(spark, folder, "documents"), default_ranks())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
