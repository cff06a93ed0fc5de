import os
import random
import struct
from hashlib import sha256

import pyarrow as pa
import pytest

from studymart.llm import bpe
from studymart.llm.queries import load_multilingual_tokenizer, token_round_trip
from studymart.llm.texts import TextBatch
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_verify,
    documents,
    add_colliding_columns,
)

tiktoken = pytest.importorskip("tiktoken")
pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary"
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_multilingual_tokenizer(spark)


def encode_with_tiktoken(ranks, texts):
    encoding = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


def encode(ranks, texts):
    return (
        bpe.Tokenizer(ranks)
        .encode(TextBatch.of(text.encode() for text in texts))
        .to_pylist()
    )


def test_rank_queue_orders_by_rank_then_position():
    rng = random.Random(0)
    queue = bpe.RankQueue(bpe.MAX_RANKS)
    ranks = [
        0,
        63,
        64,
        4095,
        4096,
        bpe.MAX_RANKS - 1,
        *rng.sample(range(bpe.MAX_RANKS), 50),
    ]
    entries = [(rng.choice(ranks), rng.randrange(99)) for _ in range(500)]
    for entry in entries:
        queue.push(*entry)
    assert [*queue.drain()] == sorted(entries)
    assert [*queue.drain()] == []


def test_encoding_matches_tiktoken_for_unusual_whitespace_and_long_pre_tokens(
    tokenizer,
):
    rng = random.Random(0)
    symbols = [*"   \n\tas'1é\xa0\x85\x1c 　日!😀\0", "'ll", "<|endoftext|>"]
    texts = ["".join(rng.choices(symbols, k=rng.randrange(9))) for _ in range(5_000)]
    texts += ["a" * 20_001, "".join(rng.choices("theinr", k=20_000)), " " * 5_000 + "x"]
    assert encode(tokenizer.ranks, texts) == encode_with_tiktoken(
        tokenizer.ranks, texts
    )


def test_unicode_character_classes_match_tiktoken():
    # Any byte merges with a following "a", "1" or "!", unless a pre-token boundary separates them.
    tokens = [
        bytes([byte]) + suffix
        for suffix in (b"", b"a", b"1", b"!")
        for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x40000)])
    texts = [f"{c}a{c}1{c}!" for c in characters]
    results = zip(texts, encode(ranks, texts), encode_with_tiktoken(ranks, texts))
    assert [
        hex(ord(text[0])) for text, actual, expected in results if actual != expected
    ][:9] == []


@pytest.mark.parametrize("seed", range(10))
def test_handles_merges_that_create_lower_rank_pairs(seed):
    rng = random.Random(seed)
    merged = {bytes(rng.choices(b"ab", k=rng.randint(2, 5))): None for _ in range(30)}
    ranks = {
        token: n for n, token in enumerate([*(bytes([b]) for b in range(256)), *merged])
    }
    texts = ["".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(200)]
    assert encode(ranks, texts) == encode_with_tiktoken(ranks, texts)


def test_encode_decode_round_trip(spark, tokenizer):
    docs = add_colliding_columns(documents(spark, EDGE_CASE_ROWS), "token_ids")
    texts = [t for _, t in EDGE_CASE_ROWS]
    encoded = bpe.encode_documents(docs, tokenizer)
    actual = collect_and_verify(
        bpe.decode_documents(encoded, tokenizer), EDGE_CASE_ROWS
    )
    assert [row["token_ids"] for row in actual] == encode_with_tiktoken(
        tokenizer.ranks, texts
    )
    assert [row["decoded"].decode() for row in actual] == [text or "" for text in texts]
    verified = collect_and_verify(
        bpe.encode_and_verify(docs, tokenizer), EDGE_CASE_ROWS
    )
    assert all(row["round_trip"] for row in verified)
    assert bpe.encode_documents(docs.limit(0), tokenizer).collect() == []


def test_round_trip_query_returns_digests_of_token_ids_and_bytes(
    spark, tokenizer, tmp_path
):
    documents(spark, EDGE_CASE_ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    expected = set()
    for (doc_id, _), text, ids in zip(
        EDGE_CASE_ROWS, texts, encode_with_tiktoken(tokenizer.ranks, texts)
    ):
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.add(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    assert set(token_round_trip(spark, str(tmp_path)).collect()) == expected


def test_unknown_ids_decode_to_null(tokenizer):
    ids = pa.array(
        [[], None, [-1], [10**6], [None], [tokenizer.ranks[b"a"]]], pa.list_(pa.int32())
    )
    assert tokenizer.decode(ids).to_pylist() == [b"", None, None, None, None, b"a"]
    with pytest.raises(ValueError, match="every byte"):
        bpe.Tokenizer({b"a": 0})
