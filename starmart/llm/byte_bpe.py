"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

Each piece that the split pattern yields starts as single bytes in a linked list. Every pair of
neighbours that forms a token waits in the bucket of that token's rank. A two-level bitmap marks
the buckets in use, so the lowest rank is found by two find-first-set steps however many pairs
wait. A pair whose tokens have changed since it was queued is stale and skipped. The work for a
piece of n bytes grows almost in proportion to n, also for pieces of millions of bytes.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from starmart.llm.words import blocks

#: How text is split into pieces that are encoded by themselves.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_REMEMBERED = 600_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of lines 'base64 rank'."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Encodes and decodes by one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.ranks = ranks
        self.last = max(ranks.values())
        # Counted down from the last rank, so that the highest bit set is the lowest rank.
        self.urgency = {token: self.last - rank for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.tokens = np.empty(self.last + 1, object)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.pieces = _Pieces(self)

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece: always the lowest rank first, of equal ranks the leftmost."""
        n, urgency_of = len(piece), self.urgency.get
        after = list(range(1, n + 2))  # where the token that begins here ends
        before = list(range(-1, n))
        buckets: dict[int, list[int]] = {}
        leaves: dict[int, int] = {}
        root = 0
        waiting = [urgency_of(piece[i : i + 2]) for i in range(n - 1)]  # what is queued for each place
        waiting += (None, None)
        fresh = [(i, u) for i, u in enumerate(waiting) if u is not None]
        while True:
            for i, u in fresh:
                if u in buckets:
                    heappush(buckets[u], i)
                else:
                    buckets[u] = [i]
                    high = u >> 8
                    leaves[high] = leaves.get(high, 0) | 1 << (u & 255)
                    root |= 1 << high
            if not root:
                break
            high = root.bit_length() - 1
            leaf = leaves[high]
            low = leaf.bit_length() - 1
            u = high << 8 | low
            places = buckets[u]
            i = heappop(places)
            if not places:
                del buckets[u]
                leaves[high] = leaf = leaf ^ 1 << low
                if not leaf:
                    root ^= 1 << high
            fresh = []
            if waiting[i] != u:
                continue
            middle = after[i]
            end = after[i] = after[middle]
            waiting[middle] = waiting[i] = None
            if end < n:
                before[end] = i
                waiting[i] = u = urgency_of(piece[i : after[end]])
                if u is not None:
                    fresh.append((i, u))
            left = before[i]
            if left >= 0:
                waiting[left] = u = urgency_of(piece[left:end])
                if u is not None:
                    fresh.append((left, u))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return ids

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, self.split(text))), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.tokens[ids].tolist())


class _Pieces(dict):
    """Token ids, as raw 32-bit values, of the pieces seen lately; filled on demand.

    When it is full, its entries move to an older generation, from which those still in use return.
    """

    def __init__(self, codec: Codec) -> None:
        super().__init__()
        self.codec = codec
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            data = piece.encode()
            whole = self.codec.ranks.get(data)
            ids = array("i", self.codec.merge(data) if whole is None else [whole]).tobytes()
        if len(piece) <= 40:
            if len(self) >= _REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


_CODECS: dict[int, Codec] = {}


def _codec(ranks: dict[bytes, int]) -> Codec:
    """The codec of a broadcast table of ranks, kept by the worker for its next tasks."""
    if id(ranks) not in _CODECS:
        _CODECS.clear()
        _CODECS[id(ranks)] = Codec(ranks)
    return _CODECS[id(ranks)]


def encode(documents: DataFrame, ranks: dict[bytes, int], restore: bool = False) -> DataFrame:
    """documents with a column tokens, the ids of text, and with restore also decoded.

    decoded holds the bytes that the ids stand for. Columns of these names are replaced, all other
    columns and rows are kept. A null or empty text has no tokens and decodes to no bytes.
    """
    rows = documents.drop("tokens", "decoded")
    sent = rows.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(sent.value)
        for block in blocks(batches):
            ids = [codec.encode(text or "") for text in block.column("text").to_pylist()]
            bounds = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            made = {"tokens": pa.ListArray.from_arrays(bounds, np.concatenate(ids))}
            if restore:
                made["decoded"] = pa.array(map(codec.decode, ids), pa.binary())
            yield pa.RecordBatch.from_arrays([*block.columns, *made.values()], [*block.schema.names, *made])

    return rows.mapInArrow(run, _schema(rows, "tokens array<int>" + ", decoded binary" * restore))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """encoded with a column decoded, the bytes that the ids in tokens stand for; null has none."""
    rows = encoded.drop("decoded")
    sent = rows.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(sent.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                block = batch.slice(at, 1000)
                texts = [codec.decode(np.asarray(ids.values)) if ids.is_valid else b"" for ids in block.column("tokens")]
                yield pa.RecordBatch.from_arrays([*block.columns, pa.array(texts, pa.binary())], [*block.schema.names, "decoded"])

    return rows.mapInArrow(run, _schema(rows, "decoded binary"))


def _schema(rows: DataFrame, more: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), more])
