"""Byte-level BPE: texts to token ids and token ids back to the exact bytes.

Ids come from the tiktoken library over a local rank file.  Texts beyond
``LONG_TEXT`` characters are cut where a single space stands between two
letters or digits: no match of the split pattern spans such a place, so the
pieces give the same ids as the whole text while the library only ever sees
bounded strings.  A stretch without such a place stays in one piece.

Ids travel as little-endian unsigned 32-bit integers in one binary cell, so
hashes and lengths are plain Spark functions.  Null texts count as empty.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources.tables import read_table

#: The split pattern published with the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

LONG_TEXT = 100_000
SAFE_CUT = re.compile(r"(?<=[^\W_]) (?=[^\W_])")


def default_ranks() -> str:
    """The 50k byte-level rank file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=4)
def load_encoding(ranks_file: str):
    """The tiktoken encoding of one rank file, loaded once per Python worker."""
    import tiktoken
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, size: int = LONG_TEXT) -> Iterator[str]:
    """Cut ``text`` into pieces of about ``size`` characters at safe places only."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding, text: str, size: int = LONG_TEXT) -> bytes:
    """Token ids of one text as little-endian unsigned 32-bit integers."""
    parts = [encoding.encode_ordinary(piece) for piece in safe_pieces(text, size)]
    return b"".join(np.asarray(ids, dtype="<u4").tobytes() for ids in parts)


def decode_ids(encoding, ids: bytes) -> bytes:
    """The bytes that encoded ids stand for."""
    return encoding.decode_bytes(np.frombuffer(ids, dtype="<u4").tolist())


def encoded(text: Column, ranks_file: str) -> Column:
    """Binary column of token ids of a text column."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(ranks_file)
        for texts in batches:
            yield pd.Series([encode_text(encoding, text) for text in texts], dtype=object)

    return encode(F.coalesce(text, F.lit("")))


def decoded(ids: Column, ranks_file: str) -> Column:
    """Binary column of the bytes that a column of encoded ids stands for."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(ranks_file)
        for cells in batches:
            yield pd.Series([decode_ids(encoding, cell) for cell in cells], dtype=object)

    return decode(ids)


def round_trip(text: Column, ranks_file: str) -> Column:
    """Struct column of a text's ids and of the bytes decoded from them.

    One user function for both, so that each core feeds one Python worker.
    """

    @F.pandas_udf("ids binary, back binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks_file)
        for texts in batches:
            ids = [encode_text(encoding, text) for text in texts]
            back = [decode_ids(encoding, cell) for cell in ids]
            yield pd.DataFrame({"ids": ids, "back": back})

    return both(F.coalesce(text, F.lit("")))


def token_digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Encode every text, decode the ids again and return counts and hashes of both.

    One row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` over the
    ids and ``decoded_sha256`` over the decoded bytes.  Other columns are
    ignored; repeated rows give repeated results.
    """
    both = docs.select("doc_id", round_trip(F.col("text"), ranks_file).alias("t"))
    return both.select(
        "doc_id", F.floor(F.length("t.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("t.ids", 256).alias("ids_sha256"), F.sha2("t.back", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and round-trip hashes of every document."""
    return token_digests(read_table(spark, folder, "documents"), default_ranks())
