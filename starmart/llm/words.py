"""Words of Arrow text columns as 64-bit hashes, computed over whole buffers with numpy.

UTF-8 bytes are classified by a 256-entry table, so a word is a run of bytes the table marks.
A-Z are lowered. A word's hash is a polynomial in its bytes modulo 2**64, taken as a difference
of running sums and moved to a common power, then mixed; equal words have equal hashes wherever
they stand. Buffers are worked through in pieces, so memory does not grow with a text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that belong to words split at ASCII white space (\x20, \x09-\x0D).
NOT_SPACE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
#: Bytes of digits, ASCII letters and every character beyond ASCII.
ALPHANUMERIC = np.array([0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])

_LOWER = np.array([b + 33 if 0x41 <= b <= 0x5A else b + 1 for b in range(256)], np.uint64)
_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 19
BLOCK_BYTES = 4 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


class _Powers:
    """Powers of the hash's base and of its inverse, extended when a longer piece needs them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, _PIECE + 4096)
            self.up, self.down = (np.full(size, x, np.uint64) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
            for powers in (self.up, self.down):
                powers[0] = 1
                np.multiply.accumulate(powers, out=powers)
        return self.up[:n], self.down


_POWERS = _Powers()


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the n + 1 places where texts begin; null counts as empty."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    ends = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if not len(texts) or ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def word_places(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and byte after the last of every word; no word reaches over a text's end."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    filled = bounds[:-1][bounds[1:] > bounds[:-1]]
    begins[filled] = inside[1:-1][filled]
    last = bounds[1:][bounds[1:] > bounds[:-1]] - 1
    ends[last] = inside[1:-1][last]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hash_spans(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the lowered bytes of each span; spans are ascending and do not overlap."""
    out = np.empty(len(begins), np.uint64)
    i = 0
    while i < len(begins):
        j = max(i + 1, int(np.searchsorted(ends, begins[i] + _PIECE, "right")))
        lo, hi = int(begins[i]), int(ends[j - 1])
        up, down = _POWERS.upto(hi - lo)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(_LOWER[data[lo:hi]] * up, out=sums[1:])
        b = begins[i:j] - lo
        out[i:j] = (sums[ends[i:j] - lo] - sums[b]) * down[b]
        i = j
    return mix(out)


def hash_runs(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of 64-bit values; runs may overlap, and equal ones have equal hashes wherever they stand."""
    up, down = _POWERS.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values.astype(np.uint64)) * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * down[begins])


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the n + 1 indices where each text's words begin."""
    data, bounds = text_buffer(texts)
    begins, ends = word_places(data, bounds, word_bytes)
    return hash_spans(data, begins, ends), np.searchsorted(begins, bounds)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts hold up to limit bytes together; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, done + limit, "right")))
            yield batch.slice(start, end - start)
            start = end


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose row i holds the raw bytes of values[bounds[i]:bounds[i + 1]]."""
    values = np.ascontiguousarray(values)
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), pa.py_buffer(values)]
    )
