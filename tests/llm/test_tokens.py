"""Token operators against the plain libraries, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest

from quire.llm import byte_tokens, token_files
from tests.llm.conftest import LONG, TEXTS


@pytest.fixture(scope="module")
def tokenizers_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizer folder")
    return os.environ["TOKENIZER_DIR"]


def test_digests_match_the_library(docs, tokenizers_dir):
    ranks = byte_tokens.default_ranks()
    encoding = byte_tokens.load_encoding(ranks)
    expected = []
    for doc_id, text in TEXTS:
        ids = encoding.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256((text or "").encode()).hexdigest()))
    found = byte_tokens.token_digests(docs, ranks)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert byte_tokens.token_digests(docs.limit(0), ranks).count() == 0


def test_separate_encode_and_decode(docs, tokenizers_dir):
    ranks = byte_tokens.default_ranks()
    ids = docs.select("doc_id", "text", byte_tokens.encoded(docs["text"], ranks).alias("ids"))
    for row in ids.select("text", byte_tokens.decoded(ids["ids"], ranks).alias("back")).collect():
        assert bytes(row["back"]).decode() == (row["text"] or "")


def test_long_texts_are_cut_without_changing_ids(tokenizers_dir):
    encoding = byte_tokens.load_encoding(byte_tokens.default_ranks())
    text = LONG[:3_000] + "  two  spaces \n\n it's 12 34 ... end"
    assert len(list(byte_tokens.safe_pieces(text, 50))) > 10
    assert "".join(byte_tokens.safe_pieces(text, 50)) == text
    whole = np.array(encoding.encode_ordinary(text), "<u4").tobytes()
    assert byte_tokens.encode_text(encoding, text, 50) == whole


def test_token_files_round_trip(spark, docs, tokenizers_dir, tmp_path):
    from tokenizers import Tokenizer
    path = token_files.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    shards = token_files.write_tokens(docs, str(tmp_path / "tokens"), path)
    found = token_files.read_tokens(shards, str(tmp_path / "tokens"), "<u2").orderBy("start").collect()
    start, expected = 0, []
    for doc_id, text in sorted(TEXTS, key=lambda r: r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in found] == expected
    assert token_files.write_tokens(docs.limit(0), str(tmp_path / "none"), path).count() == 0


def test_shards_follow_the_volume_and_are_written_in_batches(spark, docs, tokenizers_dir, tmp_path, monkeypatch):
    path = token_files.default_tokenizer()
    table = docs.unionByName(spark.range(1_000, 1_400).selectExpr("id AS doc_id", "repeat('some words ', int(id % 9)) AS text"),
                             allowMissingColumns=True)
    whole = token_files.write_tokens(table, str(tmp_path / "whole"), path)
    expected = sorted(map(tuple, token_files.read_tokens(whole, str(tmp_path / "whole"), "<u2").collect()))
    monkeypatch.setattr(token_files, "SHARD_CHARS", 2_000)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        shards = token_files.write_tokens(table, str(tmp_path / "small"), path)
        assert shards.count() > whole.count()
        assert sorted(map(tuple, token_files.read_tokens(shards, str(tmp_path / "small"), "<u2").collect())) == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert not [name for name in os.listdir(tmp_path / "small") if name.count(".") > 1]
