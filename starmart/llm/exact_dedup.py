"""Exact duplicates among texts, by recipes of content-defined chunks.

A text is cut where a rolling hash of its last bytes has a given pattern, so equal texts are cut alike and equal passages
mostly are too. A chunk's identifier is a keyed 128-bit digest. Identifiers are verified over all chunks: contents are
brought together by identifier, once per distinct chunk of a task, and should two contents share one, all are made anew
with another key. Texts are then equal exactly when their ordered identifiers are, and only these lists are compared. No row
that moves holds more than a chunk or a list, however long its text.

The copies of one text may be any share of all rows. The few groups that hold more than a thousandth of the rows are
broadcast, so their members stay where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import blocks, text_buffer
from starmart.operators.joins import bounded_broadcast
from starmart.session import scratch_dir

#: A cut follows a byte whose rolling hash ends in this many zero bits: chunks of about 2 KB.
CUT_BITS = 11
SHORTEST, LONGEST = 256, 16384
WINDOW = 32
IDENTIFIER = 16
_PIECE = 1 << 20

_BYTES = np.frombuffer(hashlib.shake_128(b"chunk boundaries").digest(1024), np.uint32)


def cut_places(data: np.ndarray) -> np.ndarray:
    """Places after which a chunk may end: the hash of the WINDOW bytes up to there has the pattern."""
    found = []
    for start in range(0, len(data), _PIECE):
        first = max(0, start - WINDOW)
        sums = _BYTES[data[first : start + _PIECE]]
        width = 1
        while width < WINDOW:
            sums[width:] += sums[:-width] << np.uint32(width)
            width *= 2
        places = np.flatnonzero((sums >> np.uint32(32 - CUT_BITS)) == 0) + first
        found.append(places[places >= start] + 1)
    return np.concatenate(found) if found else np.empty(0, np.int64)


def chunk_ends(cuts: np.ndarray, begin: int, end: int) -> list[int]:
    """Where the chunks of the text in [begin, end) end: at a cut if that gives SHORTEST to LONGEST bytes."""
    ends = []
    while begin < end:
        i = np.searchsorted(cuts, begin + SHORTEST)
        begin = min(int(cuts[i]) if i < len(cuts) else end, begin + LONGEST, end)
        ends.append(begin)
    return ends


def _chunks(texts: pa.Array) -> Iterator[list[memoryview]]:
    data, bounds = text_buffer(texts)
    cuts, view = cut_places(data), memoryview(data)
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        ends = chunk_ends(cuts, begin, end)
        yield [view[a:b] for a, b in zip([begin, *ends], ends)]


def identifier(chunk: bytes | memoryview, key: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=IDENTIFIER, key=key.to_bytes(8, "big")).digest()


def text_recipes(texts: DataFrame, key: int) -> DataFrame:
    """texts with the column text replaced by recipe: the identifiers of its chunks, one after the other."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            recipes = [b"".join(identifier(c, key) for c in chunks) for chunks in _chunks(block.column("text"))]
            yield pa.RecordBatch.from_arrays([*block.columns[:-1], pa.array(recipes, pa.binary())], names=[*block.schema.names[:-1], "recipe"])

    others = [c for c in texts.columns if c != "text"]
    schema = "".join(f"`{c}` {texts.schema[c].dataType.simpleString()}, " for c in others)
    return texts.select(*others, "text").mapInArrow(make, f"{schema}recipe binary")


def chunk_contents(texts: DataFrame, key: int) -> DataFrame:
    """(identifier, content) of every distinct chunk."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            seen = {bytes(c) for chunks in _chunks(block.column("text")) for c in chunks}
            yield pa.RecordBatch.from_arrays([pa.array([identifier(c, key) for c in seen], pa.binary()), pa.array(list(seen), pa.binary())], names=["identifier", "content"])

    return texts.select("text").mapInArrow(make, "identifier binary, content binary").distinct()


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """rows with the columns of their group; groups has one row per key, and size counts its rows.

    Fewer than 1,000 groups can hold more than a thousandth of all rows: they are broadcast.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = bounded_broadcast(groups.where(F.col(size) * 1000 > total))
    small = groups.where(F.col(size) * 1000 <= total)
    return rows.join(large, key).unionByName(rows.join(large.select(key), key, "left_anti").join(small, key))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, text_sha256, keep_id and group_size of its group of equal texts, and whether it is kept.

    Of equal texts the document with the largest doc_id is kept. A null text counts as empty, and empty texts are equal.
    Nothing in a text is changed before comparing. Of repeated rows with one doc_id and text one is kept; a null doc_id
    counts as smallest. An empty table gives no rows. Other columns are neither read nor returned.
    """
    spark, folder = docs.sparkSession, scratch_dir(docs.sparkSession, "exact-duplicates")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    key = 0
    while not chunk_contents(texts, key).groupBy("identifier").count().where("count > 1").isEmpty():
        key += 1
    named = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"), "text")
    text_recipes(named, key).write.parquet(f"{folder}/recipes")
    rows = spark.read.parquet(f"{folder}/recipes")
    groups = rows.groupBy("recipe").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
    groups.write.parquet(f"{folder}/groups")
    found = join_groups(rows, spark.read.parquet(f"{folder}/groups"), "recipe", "group_size")
    return found.select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")
