"""Hard negatives: for an anchor and each of its nearest rows of the same label, the best rows of other labels
whose score is a given share of that row's.

Anchors are clustered by direction. In each block of rows, a cluster sorts the rows once by the highest inner product
that any of its members can reach, from the angle between row and centre and the cluster's widest angle. Every member
walks that shared list and stops when no later row can still enter its result, so results are exact.

Blocks of rows meet chunks of anchors in tasks of bounded size; a cluster with many anchors is split over chunks.
Only the centres come from a sample (SAMPLE anchors at most); every row and anchor takes part in the search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import scratch_dir

SAMPLE = 4096
CLUSTERS = 16
BLOCK_ROWS = 1 << 15
CHUNK_ANCHORS = 1 << 14
STEP = 2048
MEMBERS = 512
LONGS = np.iinfo(np.int64)

FOUND = "anchor long, interval int, id long, score long"


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """One row per vector; shorter ones are filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), max(1, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _lengths(matrix: np.ndarray) -> np.ndarray:
    largest = np.abs(matrix).max(axis=1, initial=0)
    return largest * np.linalg.norm(matrix / np.where(largest == 0, 1, largest)[:, None], axis=1)


def _directions(matrix: np.ndarray) -> np.ndarray:
    lengths = _lengths(matrix)
    return matrix / np.where(lengths == 0, 1, lengths)[:, None]


def find_centres(sample: np.ndarray, clusters: int = CLUSTERS, rounds: int = 8) -> np.ndarray:
    """Directions of up to clusters groups of the sample, by spherical k-means from evenly spaced rows."""
    points = _directions(sample)
    centres = np.unique(points[np.linspace(0, len(points) - 1, min(clusters, len(points))).astype(int)], axis=0)
    for _ in range(rounds):
        nearest = (points @ centres.T).argmax(axis=1)
        for c in np.unique(nearest):
            centres[c] = points[nearest == c].sum(axis=0)
        centres = _directions(centres)
    return centres


def _fit_width(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, max(0, width - matrix.shape[1]))))[:, :width]


def highest_scores(rows: np.ndarray, lengths: np.ndarray, members: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Per row, the largest inner product that a member scaled to length 1 can have with it."""
    angle = lambda vectors: np.arccos(np.clip(_directions(vectors) @ centre, -1, 1))
    nearest = np.maximum(0, angle(rows) - angle(members).max(initial=0))
    return lengths * np.cos(nearest) * (1 + 1e-9) + lengths * 1e-7


def walk(
    rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, members: np.ndarray, member_ids: np.ndarray, member_labels: np.ndarray,
    lows: np.ndarray, highs: np.ndarray, same_label: bool, keep: int, centre: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Member, interval, row and score of the first keep rows in every member's intervals [low, high].

    Higher scores come first, ties by smaller id. Scores beyond 64 bits count as the 64-bit limit.
    """
    lengths = _lengths(rows)
    reach = highest_scores(rows, lengths, members, centre)
    order = np.argsort(-reach, kind="stable")
    rows, ids, labels, reach = rows[order], ids[order], labels[order], reach[order]
    place = np.empty(len(ids), np.int64)
    place[np.argsort(ids, kind="stable")] = np.arange(len(ids))[::-1]
    # Score and id order in one number: 64 bits hold it unless components are huge.
    size = np.abs(rows).max(initial=0) * np.abs(members).max(initial=0) * rows.shape[1]
    member_lengths = _lengths(members)
    exact = np.int64 if size < 2**53 and size * (len(ids) + 1) < 2**62 else object
    if exact is object:
        rows, members, place = (np.vectorize(int, otypes=[object])(m) for m in (rows, members, place))
    nothing = -(2**62) if exact is np.int64 else -(2**100)
    for first in range(0, len(members), MEMBERS):
        part = slice(first, first + MEMBERS)
        best = np.full((*lows[part].shape, keep), nothing, exact)
        active = np.arange(len(members))[part]
        for start in range(0, len(ids), STEP):
            seen = slice(start, start + STEP)
            scores = members[active] @ rows[seen].T
            scores = scores.astype(np.int64) if exact is np.int64 else np.clip(scores, LONGS.min, LONGS.max)
            fits = (labels[seen] == member_labels[active, None]) == same_label
            fits &= ids[seen] != member_ids[active, None]
            keys = scores * len(ids) + place[seen]
            for i in range(lows.shape[1]):
                inside = fits & (scores >= lows[active, i, None]) & (scores <= highs[active, i, None])
                some = np.flatnonzero(inside.any(axis=1))
                if len(some):
                    both = np.concatenate([best[active[some] - first, i], np.where(inside[some], keys[some], nothing)], axis=1)
                    best[active[some] - first, i] = np.sort(np.partition(both, -keep, axis=1)[:, -keep:], axis=1)
            if start + STEP < len(ids):
                ahead = reach[start + STEP] * member_lengths[active]
                needed = np.maximum(lows[active], best[active - first, :, 0] // len(ids))
                active = active[(ahead[:, None] >= needed).any(axis=1)]
                if not len(active):
                    break
        member, interval, slot = np.nonzero(best != nothing)
        keys = best[member, interval, slot]
        by_place = np.argsort(place.astype(np.int64))
        yield member + first, interval, ids[by_place[(keys % len(ids)).astype(np.int64)]], (keys // len(ids)).astype(np.int64)


def _search(rows: DataFrame, anchors: DataFrame, centres: np.ndarray, chunks: int, blocks: int, same_label: bool, keep: int) -> DataFrame:
    """The first keep rows of every anchor's intervals; anchors have lows and highs beside id, vector, label."""

    def meet(key, left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            vectors, members = _matrix(left["vector"]), _matrix(right["vector"])
            width = max(vectors.shape[1], members.shape[1])
            vectors, members, middles = (_fit_width(m, width) for m in (vectors, members, centres))
            ids, labels, member_ids, member_labels, cluster = (
                t[c].to_numpy() for t, c in ((left, "id"), (left, "label"), (right, "id"), (right, "label"), (right, "cluster"))
            )
            lows, highs = (np.stack(right[c].to_numpy(zero_copy_only=False)) for c in ("lows", "highs"))
            for c in np.unique(cluster):
                of = np.flatnonzero(cluster == c)
                for m, i, n, s in walk(
                    vectors, ids, labels, members[of], member_ids[of], member_labels[of], lows[of], highs[of], same_label, keep, middles[c]
                ):
                    found.append((member_ids[of][m], i.astype(np.int32), n, s))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, t) for t in (np.int64, np.int32, np.int64, np.int64)]
        return pa.table(dict(zip(("anchor", "interval", "id", "score"), columns)))

    tasks = blocks * chunks
    left = rows.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))).repartition(tasks, "block", "chunk")
    right = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).repartition(tasks, "block", "chunk")
    found = left.groupBy("block", "chunk").cogroup(right.groupBy("block", "chunk")).applyInArrow(meet, FOUND)
    first = Window.partitionBy("anchor", "interval").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= keep)


def _dealt_anchors(anchors: DataFrame, centres: np.ndarray) -> tuple[DataFrame, int]:
    """anchors with their cluster and a chunk of bounded size; small clusters share one, large ones are split."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = _fit_width(_directions(_matrix(batch.column("vector"))), centres.shape[1])
                yield batch.append_column("cluster", pa.array((points @ centres.T).argmax(axis=1).astype(np.int32)))

    schema = f"{', '.join(f'{n} {t}' for n, t in anchors.dtypes)}, cluster int"
    placed = anchors.mapInArrow(nearest, schema)
    first, parts, chunks, room = [0] * len(centres), [1] * len(centres), 0, 0
    for c, size in sorted(placed.groupBy("cluster").count().collect()):
        if size > room:
            chunks, room = chunks + -(-size // CHUNK_ANCHORS), CHUNK_ANCHORS
            parts[c] = -(-size // CHUNK_ANCHORS)
        first[c], room = chunks - parts[c], room - size // parts[c]
    at = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1)
    return placed.withColumn("chunk", (at(first) + F.pmod(F.xxhash64("id"), at(parts))).cast("int")), max(1, chunks)


def whole_components(vector: Column, scale: int) -> Column:
    """vector times scale, rounded down: scores of whole numbers are exact. Components that are not finite stay as they are."""

    def rounded(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < float(2**62), F.floor(scaled).cast("double")).otherwise(scaled)

    return F.transform(vector, rounded)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """Per anchor and positive, the first negatives whose score is low to high per cent of the positive's.

    vectors has columns id, vector (whole numbers as doubles) and label. A score is the inner product with the anchor;
    higher ones come first, ties by smaller id. An anchor's positives are its first rows of the same label.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Rows with a null id, label, vector or component, or a component that is not finite, take no part. Of rows that share
    an id, the one with the smallest label and vector counts. Missing components of shorter vectors are zeros. An anchor
    without positives, or a positive without negatives, has no rows, and an empty table gives none. Other columns are not read.
    """
    spark = vectors.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = vectors.select(
        F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"), F.coalesce(anchors, F.lit(False)).alias("anchor")
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", finite))
    folder = scratch_dir(spark, "hard-negatives")
    one = usable.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    one.write.parquet(f"{folder}/rows")
    stored = spark.read.parquet(f"{folder}/rows")
    blocks = max(1, -(-stored.count() // BLOCK_ROWS))
    rows = stored.select("id", "label", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    chosen = stored.where("anchor").select("id", "label", "vector")
    sample = chosen.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    centres = find_centres(_matrix(sample["vector"]))
    dealt, chunks = _dealt_anchors(chosen, centres)
    dealt.write.parquet(f"{folder}/anchors")
    dealt = spark.read.parquet(f"{folder}/anchors")
    everything = dealt.withColumns({"lows": F.array(F.lit(LONGS.min)), "highs": F.array(F.lit(LONGS.max))})
    _search(rows, everything, centres, chunks, blocks, True, positives).write.parquet(f"{folder}/positives")
    nearest = spark.read.parquet(f"{folder}/positives")
    # Whole scores s with low * p <= 100 * s <= high * p, in arithmetic that cannot overflow.
    share = lambda percent: F.col("score").cast("decimal(20,0)") * percent / 100
    bounded = lambda c: F.least(F.greatest(c, F.lit(int(LONGS.min)).cast("decimal(24,0)")), F.lit(int(LONGS.max)).cast("decimal(24,0)")).cast("long")
    bands = nearest.withColumns({"low": bounded(F.ceil(share(low))), "high": bounded(F.floor(share(high)))})
    bands = bands.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "low", "high"))).alias("bands"))
    sought = dealt.join(bands, F.col("id") == F.col("anchor")).select(*dealt.columns, F.col("bands.low").alias("lows"), F.col("bands.high").alias("highs"))
    width = nearest.select("anchor", (F.col("rank") - 1).alias("interval"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    # Anchors with fewer positives are searched with as many intervals as the others; the empty ones hold nothing.
    fill = lambda c, value: F.slice(F.concat(c, F.array_repeat(F.lit(value), positives)), 1, positives)
    sought = sought.withColumns({"lows": fill(F.col("lows"), int(LONGS.max)), "highs": fill(F.col("highs"), int(LONGS.min))})
    mined = _search(rows, sought, centres, chunks, blocks, False, negatives)
    return mined.join(width, ["anchor", "interval"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
