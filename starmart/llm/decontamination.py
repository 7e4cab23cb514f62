"""Benchmark passages found in training text through a distributed positional inverted index.

The index stores, for segments of some megabytes of text, every word with the places where it
stands. A segment holds whole documents, so a phrase is searched in each segment by itself and a
word that fills a third of the corpus is spread over all segments. A phrase is found by starting
at the places of its rarest word and intersecting them, shifted by the words' offsets, with the
places of its next rarest, until all words agree. A tolerance on the shifted places gives
proximity matches in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.words import ALPHANUMERIC, binary_column, blocks, split_words
from starmart.session import scratch_dir

#: Phrases sent to the tasks at a time; more are searched in further passes over the index.
PHRASES_PER_PASS = 200_000
#: Free places between two documents, so that no phrase reaches from one into the next.
_GAP = 64
_INDEX = (
    "segment bigint, doc_ids array<bigint>, text_keys array<bigint>, n_words array<bigint>, doc_places binary, terms binary, term_ends binary, places binary"
)


def _one(values: np.ndarray) -> pa.Array:
    """A column of one binary value."""
    return pa.array([np.ascontiguousarray(values).tobytes()], pa.binary())


def _index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for k, block in enumerate(blocks(batches)):
        words, first = split_words(block.column("text"), ALPHANUMERIC)
        text_of = np.repeat(np.arange(len(block)), np.diff(first))
        order = np.argsort(words, kind="stable")
        places = (np.arange(len(words)) + text_of * _GAP)[order].astype(np.uint32)
        terms, counts = np.unique(words[order], return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([TaskContext.get().partitionId() << 32 | k]),
                pa.ListArray.from_arrays([0, len(block)], block.column("doc_id")),
                pa.ListArray.from_arrays([0, len(block)], block.column("text_key")),
                pa.ListArray.from_arrays([0, len(block)], pa.array(np.diff(first))),
                _one((first[:-1] + np.arange(len(block)) * _GAP).astype(np.uint32)),
                _one(terms),
                _one(np.cumsum(counts).astype(np.uint32)),
                _one(places),
            ],
            ["segment", "doc_ids", "text_keys", "n_words", "doc_places", "terms", "term_ends", "places"],
        )


def build_index(documents: DataFrame, path: str) -> DataFrame:
    """Writes the positional index of documents (doc_id, text) as Parquet at path, and reads it.

    Words are runs of digits, letters A-Z in either case and characters beyond ASCII. A null text
    has no words. Every row is indexed by itself, also when its doc_id is null or repeated.
    """
    documents.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(_index_segments, _INDEX).write.option("compression", "zstd").parquet(path)
    return documents.sparkSession.read.parquet(path)


def phrases_of(items: DataFrame, width: int) -> DataFrame:
    """All runs of width words of each item (item_id, text); an item of fewer words is one phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words, first = split_words(block.column("text"), ALPHANUMERIC)
            counts = np.diff(first)
            n = np.where(counts > width, counts - width + 1, np.minimum(counts, 1))
            item = np.repeat(np.arange(len(block)), n)
            start = np.arange(len(item)) - np.repeat(np.cumsum(n) - n, n) + first[:-1][item]
            length = np.minimum(counts[item], width)
            ends = np.cumsum(length)
            flat = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - length, length) + np.repeat(start, length)
            bounds = np.concatenate([[0], ends]).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [block.column("item_id").take(pa.array(item)), binary_column(words[flat], bounds)], ["item_id", "phrase"]
            )

    return items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(run, "item_id string, phrase binary")


class _Segment:
    """One stored segment, its postings as one ascending array of term number and place."""

    def __init__(self, row: dict) -> None:
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.ends = np.frombuffer(row["term_ends"], np.uint32).astype(np.int64)
        self.counts = np.diff(self.ends, prepend=0)
        self.doc_places = np.frombuffer(row["doc_places"], np.uint32)
        number = np.repeat(np.arange(len(self.terms), dtype=np.int64), self.counts)
        self.postings = number << 32 | np.frombuffer(row["places"], np.uint32)

    def holds(self, term: np.ndarray, place: np.ndarray, slack: int) -> np.ndarray:
        """Whether each term stands within slack words of each place."""
        low = (term << 32) + np.maximum(place - slack, 0)
        at = np.minimum(np.searchsorted(self.postings, low), len(self.postings) - 1)
        return (self.postings[at] >= low) & (self.postings[at] <= (term << 32) + place + slack)

    def find(self, phrases: np.ndarray, lengths: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrase number, first place, and whether the match is exact, of every match."""
        none = np.zeros(0, np.int64)
        if not len(self.terms) or not len(phrases):
            return none, none, none.astype(bool)
        used = np.arange(phrases.shape[1]) < lengths[:, None]
        term = np.minimum(np.searchsorted(self.terms, phrases), len(self.terms) - 1)
        live = np.flatnonzero(((self.terms[term] == phrases) | ~used).all(axis=1))
        term, used = term[live], used[live]
        rarity = np.where(used, self.counts[term], np.iinfo(np.int64).max)
        order = np.argsort(rarity, axis=1, kind="stable")
        anchor = order[:, 0]
        rows = np.arange(len(live))
        rarest = term[rows, anchor]
        n = self.counts[rarest]
        row = np.repeat(rows, n)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        start = (self.postings[(self.ends - self.counts)[rarest][row] + nth] & 0xFFFFFFFF) - anchor[row]
        exact = np.ones(len(row), bool)
        for rank in range(1, phrases.shape[1]):
            offset = order[row, rank]
            more = used[row, offset]
            near = ~more
            near[more] = self.holds(term[row[more], offset[more]], start[more] + offset[more], slack)
            row, start, exact, offset, more = (x[near] for x in (row, start, exact, offset, more))
            check = more & exact
            exact[check] = self.holds(term[row[check], offset[check]], start[check] + offset[check], 0)
        return live[row], start, exact


def find_phrases(spark: SparkSession, index: DataFrame, phrases: DataFrame, slack: int = 2) -> DataFrame:
    """Matches of phrases (item_id, phrase) in an index: segment, doc, item_id, first, last, exact.

    doc is the document's number in its segment; first and last are its words, from 0 and
    inclusive. Exact matches of one item that touch or overlap are returned as one span. In a
    match that is not exact every word stands within slack words of its place in the phrase.
    """
    passes = max(1, math.ceil(phrases.count() / PHRASES_PER_PASS))
    numbered = phrases.withColumn("pass", F.pmod(F.xxhash64("item_id", "phrase"), F.lit(passes)))
    found = None
    for k in range(passes):
        part = numbered.where(F.col("pass") == k).select("item_id", "phrase").toArrow()
        words = [np.frombuffer(x.as_buffer(), np.uint64) for x in part.column("phrase")]
        lengths = np.array([len(x) for x in words], np.int64)
        table = np.zeros((len(words), max(lengths, default=1)), np.uint64)
        for i, x in enumerate(words):
            table[i, : len(x)] = x
        # An item without an id has the empty name here and none in the result.
        named = [None if x is None else str(x) for x in part.column("item_id").to_pylist()]
        names, item = np.unique(np.array(["" if x is None else f"={x}" for x in named]), return_inverse=True)
        sent = spark.sparkContext.broadcast((table, lengths, item, names))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            table, lengths, item, names = sent.value
            for batch in batches:
                for row in batch.to_pylist():
                    segment = _Segment(row)
                    phrase, start, exact = segment.find(table, lengths, slack)
                    doc = np.searchsorted(segment.doc_places, start + 1, "left") - 1
                    doc = np.maximum(doc, 0)
                    order = np.lexsort((start, item[phrase], doc, exact))
                    phrase, start, exact, doc = (x[order] for x in (phrase, start, exact, doc))
                    last, name = start + lengths[phrase] - 1, item[phrase]
                    other = np.ones(len(start), bool)
                    other[1:] = (doc[1:] != doc[:-1]) | (name[1:] != name[:-1]) | (exact[1:] != exact[:-1])
                    # Phrases of one item may differ in length: a span reaches to the largest end so far.
                    group = np.cumsum(other) << 34
                    last = np.maximum.accumulate(group + last) - group
                    new = other.copy()
                    new[1:] |= start[1:] > last[:-1] + 1
                    begins = np.flatnonzero(new)
                    ends = np.append(begins[1:], len(start)) - 1 if len(begins) else begins
                    base = segment.doc_places[doc[begins]].astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(begins), row["segment"], np.int64)),
                            pa.array(doc[begins]),
                            pa.array([x[1:] or None if x else None for x in names[name[begins]].tolist()], pa.string()),
                            pa.array(start[begins] - base),
                            pa.array(last[ends] - base),
                            pa.array(exact[begins]),
                        ],
                        ["segment", "doc", "item_id", "first", "last", "exact"],
                    )

        hits = index.select("segment", "doc_places", "terms", "term_ends", "places").mapInArrow(
            run, "segment bigint, doc bigint, item_id string, first bigint, last bigint, exact boolean"
        )
        found = hits if found is None else found.unionByName(hits)
    return found


def clean_documents(documents: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """documents without those that contaminated_documents reports; all columns are kept."""
    found = contaminated_documents(documents, items, width).where("contaminated")
    same = (F.xxhash64("doc.text") == F.col("found.text_key")) & F.col("doc.doc_id").eqNullSafe(F.col("found.doc_id"))
    return documents.alias("doc").join(found.select("doc_id", "text_key").alias("found"), same, "left_anti")


def contaminated_documents(documents: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """One row per document: how many of its words stand in passages of the items, and which items.

    A passage is width consecutive words of an item, or a shorter item as a whole. Returns doc_id,
    text_key (xxhash64 of the text), n_words, n_hit (words inside an exact match), items (ids of the items matched exactly, sorted
    as strings), near_items (those matched only nearly), contaminated (n_hit > 0). Null texts and
    texts without words match nothing; items with a null id count their words but are not listed.
    """
    spark = documents.sparkSession
    index = build_index(documents, scratch_dir(spark, "positional-index"))
    matches = find_phrases(spark, index, phrases_of(items, width))
    by_place = Window.partitionBy("segment", "doc").orderBy("first", "last")
    before = F.coalesce(F.max("last").over(by_place.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    covered = matches.where("exact").withColumn("fresh", F.greatest(F.lit(0), F.col("last") - F.greatest(F.col("first") - 1, before)))
    hits = covered.groupBy("segment", "doc").agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
    near = matches.where("not exact").groupBy("segment", "doc").agg(F.array_sort(F.collect_set("item_id")).alias("near_items"))
    rows = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "text_keys", "n_words")).alias("doc", "row")).select(
        "segment", F.col("doc").cast("bigint").alias("doc"), F.col("row.doc_ids").alias("doc_id"), F.col("row.text_keys").alias("text_key"), F.col("row.n_words").alias("n_words")
    )
    none = F.array().cast("array<string>")
    found = rows.join(hits, ["segment", "doc"], "left").join(near, ["segment", "doc"], "left")
    exact_items = F.coalesce("items", none)
    return found.select(
        "doc_id",
        "text_key",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        exact_items.alias("items"),
        F.array_except(F.coalesce("near_items", none), exact_items).alias("near_items"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )
