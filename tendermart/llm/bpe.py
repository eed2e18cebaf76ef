"""Byte-level BPE encoding and decoding of whole documents.

Joining two encoded texts is associative, so a long piece is encoded as a tree:
its halves are encoded on their own and joined. A join re-encodes a window of
tokens around the seam and widens it until both of its edges are stable. Two
neighbouring tokens are stable if encoding their joined bytes gives the same two
tokens. A token sequence whose neighbours are all stable is the encoding of its
bytes: the first merge across any token edge would also have happened between
those two tokens alone. So the tokens outside the window need no second look.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermart.llm.batches import in_small_batches
from tendermart.sources.tables import table_path

# The split pattern published with the rank files; pieces are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Bytes up to which a piece is merged directly, as a leaf of the tree.
LEAF_BYTES = 48
# Window bytes from which merging keeps its pairs in a heap.
HEAP_BYTES = 512
# Bytes of words, and of pieces of words, that a worker remembers.
CACHE_BYTES = 64 << 20
# What Python takes for an entry besides its text and tokens.
ENTRY_BYTES = 190
# Pairs of tokens that a worker remembers.
CACHE_PAIRS = 100_000
# Tokens decoded at once.
BLOCK_TOKENS = 1 << 16


_NO_TOKEN = 1 << 62


class _Known(dict):
    """Packed tokens of short texts, worked out when first asked for."""

    def __init__(self, pack: Callable[[str], bytes]) -> None:
        super().__init__()
        self.pack = pack
        self.taken = 0

    def __missing__(self, text: str) -> bytes:
        packed = self.pack(text)
        if len(text) <= LEAF_BYTES:
            self.taken += ENTRY_BYTES + len(text) + len(packed)
            if self.taken > CACHE_BYTES:
                self.clear()
                self.taken = 0
            self[text] = packed
        return packed


class BytePairCodec:
    """Encodes and decodes with one table of token ranks."""

    def __init__(self, rank_file: bytes) -> None:
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in (line.split() for line in rank_file.splitlines() if line.strip())}
        self.token_bytes = {rank: token for token, rank in self.ranks.items()}
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.word_start = re.compile(r"(?= )(?<=\S)")
        self._words = _Known(self._pack_word)
        self._pieces = _Known(self._pack_piece)
        self._stable: dict[tuple[int, int], bool] = {}

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text."""
        return np.frombuffer(self.pack(text), "<u4").tolist()

    def pack(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers. No
        piece runs from a non-space into a space, so the words that start there are
        encoded on their own; words and pieces seen before are looked up."""
        return b"".join(map(self._words.__getitem__, self.word_start.split(text)))

    def _pack_word(self, word: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, self.pattern.findall(word)))

    def _pack_piece(self, piece: str) -> bytes:
        tokens = self.encode_piece(piece.encode())
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        return [whole] if whole is not None else self._tree(piece)

    def _tree(self, piece: bytes) -> list[int]:
        if len(piece) <= LEAF_BYTES:
            return self.merge(piece)
        half = len(piece) // 2
        return self.join(self._tree(piece[:half]), self._tree(piece[half:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of the joined bytes of two encoded texts."""
        if not left or not right or self.stable(left[-1], right[0]):
            return left + right
        size = 1
        while True:
            size *= 2
            a, b = max(0, len(left) - size), min(size, len(right))
            window = self.merge(self.decode(left[a:] + right[:b]))
            if (a == 0 or self.stable(left[a - 1], window[0])) and (
                    b == len(right) or self.stable(window[-1], right[b])):
                return left[:a] + window + right[b:]

    def stable(self, left: int, right: int) -> bool:
        found = self._stable.get((left, right))
        if found is None:
            if len(self._stable) >= CACHE_PAIRS:
                self._stable.clear()
            found = self.merge(self.token_bytes[left] + self.token_bytes[right]) == [left, right]
            self._stable[left, right] = found
        return found

    def merge(self, piece: bytes) -> list[int]:
        """Merge neighbours, lowest rank first and leftmost among equals, until
        no pair is a token."""
        if len(piece) > HEAP_BYTES:
            return self._merge_long(piece)
        rank_of = self.ranks.get
        parts = [piece[i:i + 1] for i in range(len(piece))]
        ranks = [rank_of(piece[i:i + 2], _NO_TOKEN) for i in range(len(piece) - 1)]
        while ranks and (lowest := min(ranks)) != _NO_TOKEN:
            i = ranks.index(lowest)
            parts[i] += parts.pop(i + 1)
            ranks.pop(i)
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] + parts[i], _NO_TOKEN)
            if i < len(ranks):
                ranks[i] = rank_of(parts[i] + parts[i + 1], _NO_TOKEN)
        return [self.ranks[part] for part in parts]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges with linked neighbours and a heap of pairs, for wide windows."""
        ranks = self.ranks
        parts: list[bytes | None] = [piece[i:i + 1] for i in range(len(piece))]
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        pairs = []
        for i in range(len(parts) - 1):
            rank = ranks.get(parts[i] + parts[i + 1])
            if rank is not None:
                pairs.append((rank, i))
        heapq.heapify(pairs)
        while pairs:
            rank, i = heapq.heappop(pairs)
            j = after[i]
            if parts[i] is None or j == len(parts) or ranks.get(parts[i] + parts[j]) != rank:
                continue
            parts[i] += parts[j]
            parts[j] = None
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
                rank = ranks.get(parts[i] + parts[after[i]])
                if rank is not None:
                    heapq.heappush(pairs, (rank, i))
            if before[i] >= 0:
                rank = ranks.get(parts[before[i]] + parts[i])
                if rank is not None:
                    heapq.heappush(pairs, (rank, before[i]))
        return [ranks[part] for part in parts if part is not None]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the tokens; halves decode on their own and concatenate."""
        if len(ids) <= BLOCK_TOKENS:
            return b"".join(map(self.token_bytes.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


_CODECS: dict[int, BytePairCodec] = {}


def _codec(rank_file: bytes) -> BytePairCodec:
    """One codec per Python worker and rank file."""
    key = hash(rank_file)
    if key not in _CODECS:
        _CODECS[key] = BytePairCodec(rank_file)
    return _CODECS[key]


def _ranks(spark: SparkSession, tokenizer_dir: str | None, rank_file: str):
    """The rank file as a broadcast: it is below 1 MB, and executors need no copy of the folder."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], rank_file), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(df: DataFrame, text: str = "text", ids: str = "token_ids", tokenizer_dir: str | None = None,
           rank_file: str = RANK_FILE) -> DataFrame:
    """Add `ids`: the tokens of `text` as packed little-endian unsigned 32-bit
    integers, the form in which training loaders map token files. A null or
    empty text has no tokens. Other columns and repeated rows stay as they are."""
    ranks = _ranks(df.sparkSession, tokenizer_dir, rank_file)

    @F.pandas_udf("binary")
    def encode_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(ranks.value)
        for texts in batches:
            yield pd.Series([codec.pack(t) if t else b"" for t in texts], dtype=object)

    return in_small_batches(df).withColumn(ids, encode_texts(F.col(text)))


def decode(df: DataFrame, ids: str = "token_ids", decoded: str = "decoded", tokenizer_dir: str | None = None,
           rank_file: str = RANK_FILE) -> DataFrame:
    """Add `decoded`: the bytes that packed token ids stand for; null ids give no bytes."""
    ranks = _ranks(df.sparkSession, tokenizer_dir, rank_file)

    @F.pandas_udf("binary")
    def decode_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(ranks.value)
        for packed in batches:
            yield pd.Series([codec.decode(np.frombuffer(p, "<u4").tolist()) if p else b"" for p in packed],
                            dtype=object)

    return in_small_batches(df).withColumn(decoded, decode_ids(F.col(ids)))


def encode_and_back(df: DataFrame, text: str = "text", coded: str = "coded", tokenizer_dir: str | None = None,
                    rank_file: str = RANK_FILE) -> DataFrame:
    """Add `coded`: a struct of `token_ids`, as `encode` gives them, and `decoded`, the bytes
    that these ids stand for. One Python worker does both."""
    ranks = _ranks(df.sparkSession, tokenizer_dir, rank_file)

    @F.pandas_udf("struct<token_ids: binary, decoded: binary>")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(ranks.value)
        for texts in batches:
            packed = [codec.pack(t) if t else b"" for t in texts]
            yield pd.DataFrame({"token_ids": packed, "decoded": [codec.decode(np.frombuffer(p, "<u4").tolist()) for p in packed]},
                               dtype=object)

    return in_small_batches(df).withColumn(coded, both(F.col(text)))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and return the number of tokens
    with digests of the ids and of the decoded bytes."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    return encode_and_back(docs).select(
        "doc_id",
        F.expr("octet_length(coded.token_ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("coded.token_ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
