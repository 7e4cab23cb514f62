"""Passages that repeat across documents, removed line by line through pairwise alignment.

Frequent lines by themselves say little, so documents are compared by runs: from each line on, and
up to each line, the fewest lines that have enough words for a passage. Every line of a passage
is in such a run. Each run leads to one pair: the later document and the first one that holds the
whole run. The pairs follow the number of repeated lines and not the square of a line's frequency.

The two documents of a pair are aligned as in patience diff: runs that both have once, in their
longest common order, anchor the alignment, which grows from each anchor over equal neighbours.
What is left is aligned again, so moved and repeated passages are found too. The lines of aligned
runs are deleted from the later document; the first copy stays.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.words import hash_runs
from starmart.session import checkpoint_root

_ROW = "row struct<missing: boolean, doc_id: bigint, text_key: bigint>"


def patience_blocks(left: list[int], right: list[int]) -> list[tuple[int, int, int]]:
    """Start in left, start in right and length of each aligned block of two lists of hashes."""
    once_left, once_right = ({x for x, n in Counter(lines).items() if n == 1} for lines in (left, right))
    where = {x: i for i, x in enumerate(right) if x in once_right}
    anchors = [(i, where[x]) for i, x in enumerate(left) if x in once_left and x in where]
    if not anchors:  # every common hash repeats: its first places stand for it
        first_right = {x: i for i, x in reversed(list(enumerate(right)))}
        firsts = {x: i for i, x in reversed(list(enumerate(left)))}
        anchors = sorted((i, first_right[x]) for x, i in firsts.items() if x in first_right)
    ends, tails, before = [], [], {}
    for i, j in anchors:
        k = bisect_left(ends, j)
        before[i, j] = tails[k - 1] if k else None
        ends[k : k + 1], tails[k : k + 1] = [j], [(i, j)]
    chain, at = [], tails[-1] if tails else None
    while at:
        chain.append(at)
        at = before[at]
    blocks, done_left, done_right = [], 0, 0
    for i, j in reversed(chain):
        if i < done_left or j < done_right:
            continue
        start = 0
        while i - start > done_left and j - start > done_right and left[i - start - 1] == right[j - start - 1]:
            start += 1
        end = 1
        while i + end < len(left) and j + end < len(right) and left[i + end] == right[j + end]:
            end += 1
        blocks.append((i - start, j - start, start + end))
        done_left, done_right = i + end, j + end
    return blocks


def shortest_runs(numbers: np.ndarray, hashes: np.ndarray, words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and hash of the shortest runs of consecutive lines with min_words, from each line on and up to each line."""
    n, total = len(numbers), np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    at = np.arange(n)
    begins = np.concatenate([at, np.searchsorted(total, total[1:] - min_words, "right") - 1])
    ends = np.concatenate([np.searchsorted(total, total[:-1] + min_words), at + 1])
    inside = (begins >= 0) & (ends <= n)
    begins, ends = begins[inside], ends[inside]
    whole = numbers[ends - 1] - numbers[begins] == ends - 1 - begins
    begins, ends = np.unique(np.stack([begins[whole], ends[whole]]), axis=1)
    return begins, ends, hash_runs(hashes, begins, ends)


def _runs(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for lines in batch.column("lines"):
                numbers, hashes, words = (lines.values.field(i).to_numpy() for i in range(3))
                found.append(np.unique(shortest_runs(numbers, hashes, words, min_words)[2]))
            rows = np.repeat(np.arange(batch.num_rows), [len(keys) for keys in found[1:]])
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(rows)), pa.array(np.concatenate(found).view(np.int64))], ["row", "run"])

    return run


def common_lines(
    later: tuple[np.ndarray, np.ndarray, np.ndarray], earlier: tuple[np.ndarray, np.ndarray, np.ndarray], min_words: int
) -> np.ndarray:
    """Which lines of later (numbers, hashes, words) stand in a passage of min_words that earlier has too.

    The documents are aligned by their runs of lines. What an alignment finds is taken out of both, wherever it repeats,
    and the rest is aligned again until nothing is in common.
    """
    begins, ends, runs = shortest_runs(*later, min_words)
    left, right = runs.tolist(), shortest_runs(*earlier, min_words)[2].tolist()
    common = np.zeros(len(later[0]), bool)
    while found := {run for start, _, n in patience_blocks(left, right) for run in left[start : start + n]}:
        for k in np.flatnonzero(np.isin(runs, np.array(list(found), runs.dtype))).tolist():
            common[begins[k] : ends[k]] = True
        left, right = ([run for run in side if run not in found] for side in (left, right))
    return common


def _align(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, gone = [], []
            for k in range(batch.num_rows):
                later, earlier = (batch.column(c)[k].values for c in ("lines", "first_lines"))
                common = common_lines(*(tuple(side.field(i).to_numpy() for i in range(3)) for side in (later, earlier)), min_words)
                gone += later.field(3).to_numpy()[common].tolist()
                rows += [k] * int(common.sum())
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(rows, pa.int64())), pa.array(gone, pa.int32())], ["row", "place"])

    return run


def remove_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """documents without the passages of at least min_words words that an earlier document has.

    documents has doc_id and text; all columns and rows are kept, text is cut, and removed_lines
    (a column of that name is replaced) says how many lines went. Earlier is by doc_id; null ids
    come last. A passage is a block of whole lines, equal but for blanks at their ends; empty
    lines inside it do not part it. A text that repeats an earlier one as a whole is left with
    what is not part of such a passage, if anything. Rows with equal id and text count as one
    document and keep their first copy each. Null and empty texts stay as they are.
    """
    checkpoint_root(documents.sparkSession)
    missing = F.col("doc_id").isNull()
    name = F.struct(missing.alias("missing"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.xxhash64("text").alias("text_key"))
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("place"), F.trim(line).alias("value")))
    # Lines are numbered without the empty ones, so that these do not part a passage.
    entry = F.transform(
        F.filter(lines, lambda x: x.value != ""),
        lambda x, i: F.struct(i.alias("line"), x.place.alias("place"), F.xxhash64(x.value).alias("hash"), F.size(F.split(x.value, " +")).alias("words")),
    )
    every = documents.select(name.alias("row"), F.explode(entry).alias("entry")).select("row", "entry.*").distinct()
    shared = every.groupBy("hash").agg(F.min("row").alias("first"), F.max("row").alias("last")).where("first != last")
    found = every.join(shared.select("hash"), "hash")
    run = F.col("line") - F.row_number().over(Window.partitionBy("row").orderBy("line"))
    long_runs = F.sum("words").over(Window.partitionBy("row", "run")) >= min_words
    passages = found.withColumn("run", run).withColumn("long", long_runs).where("long").drop("run", "long").checkpoint()

    texts = passages.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("line", "hash", "words", "place"))).alias("lines"))
    runs = texts.mapInArrow(_runs(min_words), f"{_ROW}, run bigint")
    holders = runs.groupBy("run").agg(F.min("row").alias("first"), F.max("row").alias("last")).where("first != last").select("run", "first")
    pairs = runs.join(holders, "run").where("row != first").select("row", "first").distinct()
    firsts = texts.select(F.col("row").alias("first"), F.col("lines").alias("first_lines"))
    aligned = pairs.join(texts, "row").join(firsts, "first").select("row", "lines", "first_lines")
    gone = aligned.mapInArrow(_align(min_words), f"{_ROW}, place int")
    cut = gone.groupBy("row").agg(F.collect_set("place").alias("gone"))

    joined = documents.alias("cut").join(cut.alias("lost"), name == F.col("lost.row"), "left")
    lost = F.col("lost.gone")
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(lost, i))
    text = F.when(lost.isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias("text") if c == "text" else F.col(f"cut.{c}") for c in documents.columns if c != "removed_lines"]
    removed = F.when(lost.isNull(), 0).otherwise(F.size(lost))
    return joined.select(*columns, removed.alias("removed_lines"))
