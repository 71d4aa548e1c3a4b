"""Token ids of a corpus as flat integer files that training jobs memory-map.

A token folder holds, for each shard, three raw little-endian arrays:

* ``<shard>.ids``: the token ids of its documents, one after another, in the
  narrowest unsigned type that holds the vocabulary;
* ``<shard>.offsets``: signed 64-bit offsets, one per document and one for the end;
* ``<shard>.docs``: signed 64-bit document ids.

Shards hold ascending ranges of document ids; tasks write them batch by batch.  A shard's base, the number of
ids before it, is the running sum of the shards' totals, so a document's place
in the corpus is its shard's base plus its offset.

Files are written by the tasks themselves, under a temporary name that is then
renamed: a task that runs again replaces its shard with the same bytes.  Memory
mapping needs a folder that every machine mounts.

Null texts count as empty; such a document holds the end id only.
"""

from __future__ import annotations

import os
import re
import unicodedata
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import lru_cache
from itertools import chain
from typing import BinaryIO

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.session import scratch_dir, shuffle_partitions
from quire.sources.tables import read_table

END_ID = 2
CACHED_PIECES = 1_000_000
#: Characters of text per shard, about; a shard's files are a little smaller than that.
SHARD_CHARS = 1 << 30

#: Latin letters and numbers, on whose case and class every Unicode version agrees.
LATIN = [chr(c) for c in (*range(0x21, 0x7F), *range(0xA1, 0x250))]
LETTERS = "".join(c for c in LATIN if unicodedata.category(c)[0] == "L")
NUMBERS = "".join(c for c in LATIN if unicodedata.category(c)[0] == "N")
PLAIN = re.compile(r"[ \t\n\r\x0b\x0c\x21-\x7e\xa1-ɏ]*")
PIECE = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^ \t\n\r\x0b\x0c{LETTERS}{NUMBERS}]+")
CHUNK = re.compile(r"[^ \t\n\r\x0b\x0c]+")


def default_tokenizer() -> str:
    """The word-end BPE vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def id_type(vocabulary_size: int) -> str:
    """The narrowest unsigned integer type for ids below ``vocabulary_size``."""
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


class PieceIds(dict):
    """Encoded ids by piece of text, filled on first use.

    The tokenizer lower-cases, drops white space and encodes words, digits and
    runs of other signs on their own, so a text's ids are the ids of these
    pieces.  Corpora repeat their words: most pieces are looked up, not encoded.
    Stretches with characters beyond Latin go through the whole tokenizer.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.dtype = id_type(self.tokenizer.get_vocab_size())
        self.model = self.tokenizer.model
        self.byte_names = byte_names()

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        named = piece.encode().decode("latin-1").translate(self.byte_names)
        self[piece] = ids = self.packed([token.id for token in self.model.tokenize(named)])
        return ids

    def packed(self, ids: list[int]) -> bytes:
        return np.array(ids, dtype=self.dtype).tobytes()

    def encode(self, text: str) -> bytes:
        if PLAIN.fullmatch(text):
            return b"".join(map(self.__getitem__, PIECE.findall(text.lower())))
        return b"".join(self.encode(chunk) if PLAIN.fullmatch(chunk) else
                        self.packed(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
                        for chunk in CHUNK.findall(text))


def byte_names() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for U+0100 onwards.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def piece_ids(tokenizer_file: str) -> PieceIds:
    """One cache per tokenizer and Python worker."""
    return PieceIds(tokenizer_file)


def encoded(text: Column, tokenizer_file: str, end_id: int = END_ID) -> Column:
    """Binary column of each text's ids, the end id included."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache = piece_ids(tokenizer_file)
        end = np.array([end_id], dtype=cache.dtype).tobytes()
        for texts in batches:
            yield pd.Series([cache.encode(text) + end for text in texts], dtype=object)

    return encode(F.coalesce(text, F.lit("")))


def with_shard(docs: DataFrame, shards: int) -> DataFrame:
    """Add ``shard``: ascending ranges of ``doc_id`` with about equally many documents."""
    steps = [i / shards for i in range(1, shards)]
    cuts = docs.select(F.percentile_approx("doc_id", steps, max(10_000, 20 * shards))).first()[0] if steps else None
    inner = F.array(*[F.lit(c) for c in sorted(set(cuts or []))]).cast("array<bigint>")
    return docs.withColumn("shard", F.size(F.filter(inner, lambda c: c < F.col("doc_id"))))


def local_path(folder: str) -> str:
    """A mounted folder's plain path."""
    path = re.sub(r"^file:/+", "/", folder)
    if "://" in path:
        raise ValueError(f"token files are memory-mapped and need a mounted folder, not {folder}")
    return path


@contextmanager
def new_files(*paths: str) -> Iterator[list[BinaryIO]]:
    """Files to write under temporary names, which get their own once all are whole."""
    partial = [f"{path}.{uuid.uuid4().hex}" for path in paths]
    with ExitStack() as stack:
        yield [stack.enter_context(open(path, "wb")) for path in partial]
    for made, path in zip(partial, paths):
        os.replace(made, path)


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str) -> DataFrame:
    """Encode ``docs`` into a token folder and return its shards.

    One row per shard: ``shard``, ``n_docs``, ``n_tokens`` and ``base``.  Equal
    document ids stay together, ordered by their ids' bytes.
    """
    spark = docs.sparkSession
    target = local_path(folder)
    os.makedirs(target, exist_ok=True)
    chars = docs.select(F.sum(F.length("text"))).first()[0] or 0
    shards = max(shuffle_partitions(spark), -(-chars // SHARD_CHARS))
    id_bytes = np.dtype(id_type(_vocabulary_size(tokenizer_file))).itemsize

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = (rows for rows in batches if len(rows))
        first = next(batches, None)
        if first is None:
            return
        shard = int(first["shard"].iloc[0])
        n_docs, n_tokens = 0, 0
        stem = os.path.join(target, f"{shard:06d}")
        with new_files(stem + ".ids", stem + ".offsets", stem + ".docs") as (ids, offsets, names):
            offsets.write(np.zeros(1, "<i8").tobytes())
            for rows in chain([first], batches):
                ids.writelines(rows["ids"])
                ends = n_tokens + np.cumsum(rows["ids"].map(len).to_numpy("<i8") // id_bytes)
                offsets.write(ends.astype("<i8").tobytes())
                names.write(rows["doc_id"].to_numpy("<i8").tobytes())
                n_docs, n_tokens = n_docs + len(rows), int(ends[-1])
        yield pd.DataFrame({"shard": [shard], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    rows = (with_shard(docs.select("doc_id", "text"), shards)
            .select("doc_id", "shard", encoded(F.col("text"), tokenizer_file).alias("ids"))
            .repartitionById(shards, F.col("shard"))
            .sortWithinPartitions("doc_id", "ids")
            .mapInPandas(write, "shard int, n_docs long, n_tokens long"))
    written = spark.createDataFrame(rows.collect(), rows.schema)  # one row per shard
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _vocabulary_size(tokenizer_file: str) -> int:
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer_file).get_vocab_size()


def map_shard(folder: str, shard: int, dtype: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Memory-map one shard: its ids, offsets and document ids."""
    stem = os.path.join(local_path(folder), f"{shard:06d}")
    return (np.memmap(stem + ".ids", dtype=dtype, mode="r"), np.memmap(stem + ".offsets", dtype="<i8", mode="r"),
            np.memmap(stem + ".docs", dtype="<i8", mode="r"))


def read_tokens(shards: DataFrame, folder: str, dtype: str) -> DataFrame:
    """Read a token folder back, one row per document.

    ``start`` counts the ids of all documents before it and ``ids_crc32`` is
    taken over the ids as unsigned 32-bit integers.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for shard, base in zip(rows["shard"], rows["base"]):
                ids, offsets, docs = map_shard(folder, int(shard), dtype)
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pd.DataFrame({"doc_id": np.array(docs), "start": base + offsets[:-1],
                                    "n_tokens": np.diff(offsets), "ids_crc32": sums})

    spread = shards.select("shard", "base").repartition(shuffle_partitions(shards.sparkSession), "shard")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as token files in the shared folder and read them back."""
    tokenizer_file = default_tokenizer()
    target = scratch_dir(spark, "tokens")
    shards = write_tokens(read_table(spark, folder, "documents"), target, tokenizer_file)
    return read_tokens(shards, target, id_type(_vocabulary_size(tokenizer_file)))
