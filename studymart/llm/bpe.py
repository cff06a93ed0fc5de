"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Text is split into pre-tokens by a regex. Within each, the adjacent pair of symbols whose
concatenation has the lowest rank is merged, leftmost first, until no pair has a rank. Pending
merges are kept in a ``RankQueue``, so a pre-token of millions of bytes takes near-linear time.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from studymart.llm.texts import TextBatch, binary_array, list_array, struct_array
from studymart.llm.workers import apply_to_texts, prepare_workers, with_fields
from studymart.sources import files

# Pre-tokenization pattern of the pretrained byte-level vocabularies: contractions, words, numbers,
# punctuation and whitespace.
_SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16, which tiktoken treats as punctuation.
_POST_UNICODE_16_CHARS = re.compile(
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168"
    "\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    "\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)

# Character classes inferred from one byte: ASCII alphanumeric, ASCII punctuation, visible
# non-ASCII, space, line feed, or possibly other whitespace.
_ALNUM, _SIGN, _VISIBLE, _SPACE, _LINE_FEED, _UNSURE = range(6)
_BYTE_CLASSES = {32: _SPACE, 10: _LINE_FEED} | dict.fromkeys(
    b"\xc2\xe1\xe2\xe3", _UNSURE
)
_BYTE_CLASSES |= {
    byte: _ALNUM if chr(byte).isalnum() else _SIGN for byte in range(33, 127)
}
_BYTE_CLASS_TABLE = bytes(
    _BYTE_CLASSES.get(byte, _VISIBLE if byte > 127 else _UNSURE) for byte in range(256)
)

MAX_RANKS = 64**3
_BIT_MASKS = [1 << index for index in range(64)]
_REMEMBERED_PIECES = 1_000_000
_REMEMBERED_LENGTH = 32
# Larger slices deduplicate better, since a smaller fraction of their words is distinct.
_SLICE_BYTES = 5 << 20


class RankQueue:
    """Priority queue of positions bucketed by rank, with a three-level bitmap of non-empty buckets.

    Each bit indicates whether a 64-bit word in the next level is non-zero, so three
    find-first-set operations give the lowest rank.
    """

    def __init__(self, n_ranks: int) -> None:
        self._buckets: list[list[int]] = [[] for _ in range(n_ranks)]
        self._root = 0
        self._branches = [0] * 64
        self._leaves = [0] * 64**2

    def push(self, rank: int, position: int) -> None:
        heappush(self._buckets[rank], position)
        leaf_index = rank >> 6
        leaf = self._leaves[leaf_index]
        self._leaves[leaf_index] = leaf | _BIT_MASKS[rank & 63]
        if not leaf:
            self._branches[leaf_index >> 6] |= _BIT_MASKS[leaf_index & 63]
            self._root |= _BIT_MASKS[leaf_index >> 6]

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop the smallest ``(rank, position)`` until empty; pushing while iterating is allowed."""
        buckets = self._buckets
        branches = self._branches
        leaves = self._leaves
        while root := self._root:
            branch_index = (root & -root).bit_length() - 1
            branch = branches[branch_index]
            leaf_index = (branch_index << 6) + (branch & -branch).bit_length() - 1
            leaf = leaves[leaf_index]
            rank = (leaf_index << 6) + (leaf & -leaf).bit_length() - 1
            bucket = buckets[rank]
            position = heappop(bucket)
            if not bucket:
                leaves[leaf_index] = leaf = leaf & (leaf - 1)
                if not leaf:
                    branches[branch_index] = branch = branch & (branch - 1)
                    if not branch:
                        self._root = root & (root - 1)
            yield rank, position


def _find_safe_split_points(texts: TextBatch) -> np.ndarray:
    """Return offsets that start a pre-token regardless of wider context, plus the end offset."""
    byte_classes = np.frombuffer(
        (b"\0\0" + texts.data + b"\0\0").translate(_BYTE_CLASS_TABLE), np.uint8
    )
    before_previous = byte_classes[:-3]
    previous = byte_classes[1:-2]
    current = byte_classes[2:-1]
    following = byte_classes[3:]
    is_split = (current == _SPACE) & (following <= _VISIBLE)
    is_split[texts.bounds[1:-1] - 1] = False
    is_split |= (previous == _ALNUM) & (current == _SIGN) | (previous <= _SIGN) & (
        current == _LINE_FEED
    )
    is_split |= (
        (before_previous <= _SIGN) & (previous == _LINE_FEED) & (current <= _VISIBLE)
    )
    is_split[texts.bounds] = True
    return np.flatnonzero(is_split)


def _pre_tokenize(text: str) -> list[str]:
    """Split text into pre-tokens, using the Unicode 16 definitions of letters and digits."""
    if text.isascii() or not _POST_UNICODE_16_CHARS.search(text):
        return _SPLIT_PATTERN.findall(text)
    masked_text = _POST_UNICODE_16_CHARS.sub("?", text)
    return [
        text[match.start() : match.end()]
        for match in _SPLIT_PATTERN.finditer(masked_text)
    ]


class _PieceEncoder(dict):
    """Maps a chunk of pre-tokens to its packed token ids, with a bounded cache of short chunks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self._ranks = ranks
        self._byte_pairs = [
            [ranks.get(bytes([a, b]), MAX_RANKS) for b in range(256)]
            for a in range(256)
        ]
        self._queue = RankQueue(max(ranks.values()) + 1)

    def __missing__(self, chunk: bytes) -> bytes:
        text = chunk.decode(errors="surrogateescape")
        if (
            not text.removeprefix(" ").isalpha()
            and len(pieces := _pre_tokenize(text)) > 1
        ):
            packed = b"".join(
                [self[piece.encode(errors="surrogateescape")] for piece in pieces]
            )
        else:
            ids = [self._ranks[chunk]] if chunk in self._ranks else self._merge(chunk)
            packed = array("i", ids).tobytes()
        if len(self) >= _REMEMBERED_PIECES:
            # Evict the newer half of the cache, since frequent pieces tend to appear early.
            for _ in range(_REMEMBERED_PIECES // 2):
                self.popitem()
        if len(chunk) <= _REMEMBERED_LENGTH:
            self[chunk] = packed
        return packed

    def _merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges to one pre-token and return its token ids.

        Symbols form a linked list of start offsets, and ``pair_ranks`` holds each pair's rank. The
        next merge always has a lower rank than the pair to its left, so only such pairs are queued.
        """
        size = len(piece)
        get_rank = self._ranks.get
        push = self._queue.push
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        pair_ranks, left_rank = [], MAX_RANKS
        for start in range(size - 1):
            pair_ranks.append(rank := self._byte_pairs[piece[start]][piece[start + 1]])
            if rank < left_rank:
                push(rank, start)
            left_rank = rank
        pair_ranks += MAX_RANKS, MAX_RANKS

        for rank, start in self._queue.drain():
            if (
                pair_ranks[start] != rank
            ):  # Stale entry: one of its symbols was already merged.
                continue
            right_start = next_start[start]
            end = next_start[start] = next_start[right_start]
            old_right_rank = pair_ranks[right_start]
            pair_ranks[start] = pair_ranks[right_start] = left_rank = MAX_RANKS
            if start:
                left_start = prev_start[start]
                pair_ranks[left_start] = left_rank = get_rank(
                    piece[left_start:end], MAX_RANKS
                )
                if left_rank < pair_ranks[prev_start[left_start]]:
                    push(left_rank, left_start)
            if end < size:
                prev_start[end] = start
                pair_ranks[start] = right_rank = get_rank(
                    piece[start : next_start[end]], MAX_RANKS
                )
                if right_rank < left_rank:
                    push(right_rank, start)
                if old_right_rank <= pair_ranks[end] < right_rank:
                    push(pair_ranks[end], end)

        ids, start = [], 0
        while start < size:
            ids.append(get_rank(piece[start : next_start[start]]))
            start = next_start[start]
        return ids


@dataclass(frozen=True)
class Tokenizer:
    """Byte-level BPE tokenizer. ``ranks`` maps each token to its merge rank, which is also its id."""

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        ids = set(self.ranks.values())
        if len(ids) < len(self.ranks) or min(ids) < 0 or max(ids) >= MAX_RANKS:
            raise ValueError(f"ranks must be distinct and lie in 0..{MAX_RANKS - 1}")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Tokenizer:
        """Read a rank file with one Base64-encoded token and its rank per line."""
        entries = (
            line.split(" ")
            for line in files.read_text(spark, path).splitlines()
            if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @cached_property
    def _pieces(self) -> _PieceEncoder:
        return _PieceEncoder(self.ranks)

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )

    def encode(self, texts: TextBatch) -> pa.ListArray:
        """Return each text's token ids, encoding each distinct chunk between split points once."""
        splits = _find_safe_split_points(texts)
        chunks = binary_array(texts.data, splits).dictionary_encode()
        packed = TextBatch.of(
            map(self._pieces.__getitem__, chunks.dictionary.to_numpy(False))
        )
        ids = list_array(np.frombuffer(packed.data, np.intc), packed.bounds // 4)
        ids_by_chunk = ids.take(chunks.indices)
        return list_array(
            ids_by_chunk.values,
            ids_by_chunk.offsets.take(np.searchsorted(splits, texts.bounds)),
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes, or null if it is null or has an unknown id."""
        flat_ids = ids.values
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = list_array(
            self._tokens.take(pc.if_else(in_range, flat_ids, None)), ids.offsets
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(tokens, b""), None)


def encode_text(
    spark: SparkSession, tokenizer: Tokenizer, text: Column | str = "text"
) -> Column:
    """Encode text as token ids, without special tokens; null or empty text gives an empty array."""
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    return apply_to_texts(
        spark,
        lambda texts: tokenizer_bc.value.encode(texts),
        "array<int>",
        text,
        _SLICE_BYTES,
    )


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``.

    Each row is encoded independently and in full, so duplicates are kept and there is no shuffle.
    Null or empty text gives an empty array.
    """
    encoded = docs.withColumn("token_ids", encode_text(docs.sparkSession, tokenizer))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def encode_and_verify(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode like ``encode_documents`` and add ``round_trip``: whether the ids decode to the text."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_verify_batch(texts: TextBatch) -> pa.StructArray:
        ids = tokenizer_bc.value.encode(texts)
        is_equal = pc.equal(
            tokenizer_bc.value.decode(ids), binary_array(texts.data, texts.bounds)
        )
        n_tokens = ids.value_lengths().cast(pa.int64())
        return struct_array(token_ids=ids, n_tokens=n_tokens, round_trip=is_equal)

    schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    verified = apply_to_texts(
        docs.sparkSession, encode_and_verify_batch, schema, slice_bytes=_SLICE_BYTES
    )
    return with_fields(docs, verified)


def decode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``; null if the array is null or has an unknown id."""
    prepare_workers(docs.sparkSession)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer_bc.value.decode(ids)

    return docs.withColumn("decoded", decode("token_ids"))
