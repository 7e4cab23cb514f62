"""Token counts by a byte-level BPE tokenizer compiled to a finite-state transducer.

The transducer reads a piece of text byte by byte. Its state holds what later bytes can still
change: each place where a token that is not finished may have begun, the token before that
place, and the count up to it. In byte-level BPE exactly one token can end at each byte so that
it stays apart from the token before it, so transitions are deterministic, and each is annotated
with the change of the token count. States and transitions are compiled when first needed.

Long texts are cut into chunks. A chunk maps what is pending before it to a count and to what is
pending after it. Such maps are composed pairwise, level by level, so chunks need no order of work.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from starmart.llm.byte_bpe import PATTERN
from starmart.llm.words import blocks

CHUNK = 1 << 16
_PIECES, _STATES = 400_000, 200_000
#: A token never reaches from other characters into the white space after them.
_SEAM, _LAST_SEAM = (regex.compile(way + r"(?<=\S)(?=\s)") for way in ("", "(?r)"))


def read_tokenizer(path: str) -> dict:
    """Merges, and added tokens, of a byte-level BPE tokenizer file in JSON."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # Vocabulary files write the bytes 33-126, 161-172 and 174-255 as those characters, the others from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    ids = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if all(c in byte_of for c in token)}
    merges = {}
    for rank, pair in enumerate(spec["model"]["merges"]):
        left, right = (bytes(byte_of[c] for c in part) for part in (pair if isinstance(pair, list) else pair.split(" ")))
        merges[ids[left], ids[right]] = (rank, ids[left + right])
    return {"ids": ids, "merges": merges, "added": [token["content"] for token in spec["added_tokens"]]}


class Transducer:
    """Counts the tokens of single pieces of text."""

    def __init__(self, ids: dict[bytes, int], merges: dict[tuple[int, int], tuple[int, int]]) -> None:
        self.merges, self.single = merges, [ids.get(bytes([b])) for b in range(256)]
        self.bytes_of = {i: token for token, i in ids.items()}
        made = {merged for _, merged in merges.values()} | set(self.single)
        self.child: dict[int, int] = {}
        self.ends: list[int | None] = [None]
        self.inner = [True]
        for token, i in ids.items():
            if i in made:
                node = 0
                for b in token:
                    self.inner[node] = True
                    node = self.child.setdefault(node << 8 | b, len(self.ends))
                    if node == len(self.ends):
                        self.ends.append(None)
                        self.inner.append(False)
                self.ends[node] = i
        self.restart()

    def restart(self) -> None:
        """Forgets all compiled states; they are compiled anew when needed."""
        self.apart: dict[tuple[int, int], bool] = {}
        start = ((0, None, 0),)
        self.states, self.numbers, self.moves = [start], {start: 0}, {}

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the bytes of two tokens, encoded together, give just these two."""
        known = self.apart.get((left, right))
        if known is None:
            tokens = [self.single[b] for b in self.bytes_of[left] + self.bytes_of[right]]
            while True:
                ready = [(*self.merges[pair], k) for k, pair in enumerate(pairwise(tokens)) if pair in self.merges]
                if not ready:
                    break
                _, merged, k = min(ready, key=itemgetter(0, 2))
                tokens[k : k + 2] = [merged]
            known = self.apart[left, right] = tokens == [left, right]
        return known

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """The state that follows byte, and the change of the token count."""
        open_, ended = [], None
        for node, token, count in self.states[state]:
            node = self.child.get(node << 8 | byte)
            if node is not None:
                end = self.ends[node]
                if ended is None and end is not None and (token is None or self.stay_apart(token, end)):
                    ended = (end, count + 1)
                if self.inner[node]:
                    open_.append((node, token, count))
        last, change = ended
        following = (*((node, token, count - change) for node, token, count in open_), (0, last, 0))
        number = self.numbers.setdefault(following, len(self.states))
        if number == len(self.states):
            self.states.append(following)
        self.moves[state << 8 | byte] = number, change
        return number, change

    def count(self, piece: bytes) -> int:
        if len(self.states) > _STATES:
            self.restart()
        state = total = 0
        moves = self.moves
        for b in piece:
            move = moves.get(state << 8 | b) or self.compile(state, b)
            state = move[0]
            total += move[1]
        return total


class Counter(dict):
    """Token counts of whole texts; as a dict, those of the pieces seen lately."""

    def __init__(self, tokenizer: dict) -> None:
        super().__init__()
        self.tokenizer = tokenizer
        self.transducer = Transducer(tokenizer["ids"], tokenizer["merges"])
        self.split = regex.compile(PATTERN).findall
        added = "|".join(map(regex.escape, sorted(tokenizer["added"], key=len, reverse=True)))
        self.added = regex.compile(added) if added else None
        self.older: dict[str, int] = {}

    def __missing__(self, piece: str) -> int:
        n = self.older.get(piece) or self.transducer.count(piece.encode())
        if len(piece) <= 40:
            if len(self) >= _PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = n
        return n

    def plain(self, text: str) -> int:
        """Tokens of text that begins and ends at seams; each added token in it counts as one."""
        if self.added is None or not self.added.search(text):
            return sum(map(self.__getitem__, self.split(text)))
        parts = self.added.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.split(part))) for part in parts)

    def chunk_map(self, chunk: str) -> tuple[str, int | None, str]:
        """What comes before the first seam, tokens up to the last seam, and what comes after it."""
        first = _SEAM.search(chunk)
        if first is None:
            return chunk, None, ""
        last = _LAST_SEAM.search(chunk).start()
        return chunk[: first.start()], self.plain(chunk[first.start() : last]), chunk[last:]

    def compose(self, a: tuple[str, int | None, str], b: tuple[str, int | None, str]) -> tuple[str, int | None, str]:
        """The map of two chunks that follow each other."""
        if a[1] is None and b[1] is None:
            return self.chunk_map(a[0] + b[0])
        if a[1] is None:
            joined = self.chunk_map(a[0] + b[0])
            return (joined[0], b[1], b[2]) if joined[1] is None else (joined[0], joined[1] + self.plain(joined[2]) + b[1], b[2])
        if b[1] is None:
            joined = self.chunk_map(a[2] + b[0])
            return (a[0], a[1], joined[0]) if joined[1] is None else (a[0], a[1] + self.plain(joined[0]) + joined[1], joined[2])
        return a[0], a[1] + self.plain(a[2] + b[0]) + b[1], b[2]

    def count(self, text: str) -> int:
        if len(text) <= CHUNK:
            return self.plain(text)
        maps = [self.chunk_map(text[i : i + CHUNK]) for i in range(0, len(text), CHUNK)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        before, inside, after = maps[0]
        return self.plain(before) + (0 if inside is None else inside + self.plain(after))


_COUNTERS: dict[int, Counter] = {}


def _counter(tokenizer: dict) -> Counter:
    """The counter of a broadcast tokenizer, kept by the worker for its next tasks."""
    if id(tokenizer) not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[id(tokenizer)] = Counter(tokenizer)
    return _COUNTERS[id(tokenizer)]


def count_tokens(documents: DataFrame, tokenizer: dict) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row of documents (doc_id, text).

    tokenizer comes from read_tokenizer. No begin or end tokens are added; the strings of added
    tokens inside a text count as those tokens. A null text counts as empty.
    """
    sent = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(sent.value)
        for block in blocks(batches):
            texts = block.column("text")
            counts = [counter.count(text) if text else 0 for text in texts.to_pylist()]
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), sizes, pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint")
