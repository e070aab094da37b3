"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import os
import random
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import functions as F

from carbontally.llm.bpe import SPLIT_PATTERN, Tokenizer, decode, tokenize
from carbontally.llm.queries import VOCABULARY_FILE
from tests.llm.corpora import EDGE_CASE_DOCS, documents, make_docs

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def assert_encodes_like_tiktoken(spark, ranks, tokenizer, docs):
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded_df = tokenize(
        documents(spark, docs).withColumn("original", F.col("text")),
        tokenizer,
        digests=True,
    )
    for row in encoded_df.withColumn(
        "decoded", decode(F.col("token_ids"), tokenizer)
    ).collect():
        assert row.token_ids == reference.encode_ordinary(row.original or ""), ascii(
            row.original
        )
        assert (row.n_tokens, bytes(row.decoded)) == (
            len(row.token_ids),
            (row.original or "").encode(),
        )
        assert (
            row.ids_sha256
            == sha256(
                b"".join(token_id.to_bytes(4, "little") for token_id in row.token_ids)
            ).hexdigest()
        )
        assert row.decoded_sha256 == sha256(row.decoded).hexdigest()


def load_ranks(path):
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }


@pytest.mark.parametrize("vocabulary", [VOCABULARY_FILE, "byte_bpe_50k.tiktoken"])
def test_public_vocabularies_match_tiktoken(spark, vocabulary):
    path = Path(os.environ["TOKENIZER_DIR"], vocabulary)
    rng = random.Random(8)
    fragments = [
        *"ab 1\n\t\r\x00\x1c\x85\u00a0\u2003\u200b\ufeff▁é漢ж٣½\u0301\U0001f600",
        "'s",
        "'LL",
        "  ",
        "<unk>",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)]
    assert_encodes_like_tiktoken(
        spark,
        load_ranks(path),
        Tokenizer.from_file(path),
        make_docs(texts) + EDGE_CASE_DOCS,
    )


def test_pretokenization_matches_tiktoken_for_every_character(spark):
    path = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    code_points = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE1000)]
    snippets = [
        f"a{character}'s 1{character}  {character}."
        for character in map(chr, code_points)
    ]
    texts = [
        "".join(snippets[start : start + 256]) for start in range(0, len(snippets), 256)
    ]
    assert_encodes_like_tiktoken(
        spark, load_ranks(path), Tokenizer.from_file(path), make_docs(texts)
    )


def test_ties_merge_leftmost_pair_and_whole_word_matches_skip_merging(spark):
    ranks = BYTE_RANKS | {b"aa": 256, b"bc": 257, b"ab": 258, b"xyz": 259}
    assert_encodes_like_tiktoken(
        spark,
        ranks,
        Tokenizer.from_ranks(ranks),
        make_docs(["aaa", "abc", "xyz", "xyzz"]),
    )


def test_unknown_ids_and_null_decode_to_null(spark):
    ids_df = spark.createDataFrame(
        [([104, 105],), ([],), (None,), ([256],), ([-1],), ([None],)], "ids array<int>"
    )
    decoded = ids_df.select(
        decode(F.col("ids"), Tokenizer.from_ranks(BYTE_RANKS))
    ).collect()
    assert [row[0] for row in decoded] == [b"hi", b"", None, None, None, None]


@pytest.mark.parametrize("ranks", [{b"a": 0}, BYTE_RANKS | {b"ab": 300}])
def test_rejects_incomplete_vocabulary(ranks):
    with pytest.raises(ValueError, match="every byte"):
        Tokenizer.from_ranks(ranks)
