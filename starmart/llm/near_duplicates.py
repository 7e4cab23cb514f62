"""Near-duplicate documents by a multi-index Hamming join over b-bit minhash signatures.

Every document becomes the set of its distinct word shingles and a signature of b-bit minhashes,
whose Hamming distance (symbols that differ) estimates the sets' dissimilarity. The signature is
split into chunks. By the pigeonhole principle two signatures that differ in at most
2 * chunks - 1 symbols have a chunk with at most one differing symbol, so each chunk is indexed
once for every symbol left out, and such pairs always share an index key. Candidates are
confirmed on the full sets.

Documents with equal sets form one class, and only classes are compared. Within an index key,
classes are compared with one hub picked by hash, never with each other. Hubs differ from key to
key, so a large group is joined through many hubs. Classes that share a key but are still apart are
then compared exactly, by a prefix filter: ordered from the rarest shingle to the most frequent,
similar sets must share one of their first few. Parity bits of each set bound from below how many
shingles two sets do not share, which rules out most pairs just under the threshold unseen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.words import NOT_SPACE, binary_column, blocks, mix, split_words
from starmart.operators.components import min_label_components
from starmart.session import checkpoint_root, release_shuffles

CHUNKS, SYMBOLS = 10, 6
_RANDOM = np.random.default_rng(20)
_MULTIPLIERS = _RANDOM.integers(1, 1 << 63, CHUNKS * SYMBOLS, np.uint64) * np.uint64(2) + np.uint64(1)
_WEIGHTS = _RANDOM.integers(1, 1 << 63, (CHUNKS, SYMBOLS), np.uint64) * np.uint64(2) + np.uint64(1)
#: Cells of the table that tells, before texts are shuffled, which may be needed.
_CELLS = 1 << 23
_SALTS = _RANDOM.integers(1, 1 << 63, (CHUNKS, SYMBOLS), np.uint64)
#: 64-bit numbers of parity bits that tell, before sets are compared, how much they differ at least.
_PARITY = 4


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and the n + 1 places where texts begin.

    A text of fewer words than width, but not none, has all its words as its one shingle.
    """
    words, first = split_words(texts, NOT_SPACE)
    counts = np.diff(first)
    text_of = np.repeat(np.arange(len(texts)), counts)
    left = first[1:][text_of] - np.arange(len(words))
    length = np.minimum(width, counts[text_of])
    starts = np.flatnonzero((left >= length) & ((counts[text_of] >= width) | (left == counts[text_of])))
    grams = length[starts].astype(np.uint64)
    for k in range(width):
        inside = k < length[starts]
        grams[inside] = mix(grams[inside] * np.uint64(0x9E3779B97F4A7C15) + words[starts[inside] + k])
    text_of = text_of[starts]
    bounds = np.searchsorted(text_of, np.arange(len(texts) + 1))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        grams[a:b].sort()
    keep = np.ones(len(grams), bool)
    keep[1:] = (grams[1:] != grams[:-1]) | (text_of[1:] != text_of[:-1])
    return grams[keep], np.searchsorted(text_of[keep], np.arange(len(texts) + 1))


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets, bounds = shingle_sets(block.column("text"), width)
            full = np.flatnonzero(np.diff(bounds))
            begins, n = bounds[:-1][full], len(block)
            symbols = np.zeros((n, CHUNKS * SYMBOLS), np.uint16)
            names = np.zeros((n, 2), np.uint64)
            if len(full):
                for k, m in enumerate(_MULTIPLIERS):
                    lowest = np.minimum.reduceat(sets * m, begins)
                    symbols[full, k] = mix(lowest) >> np.uint64(48)
                names[full, 0] = np.add.reduceat(sets, begins)
                names[full, 1] = np.add.reduceat(mix(sets), begins)
            row = np.arange(n + 1)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    block.column("text_key"),
                    pa.array(np.diff(bounds)),
                    binary_column(names, row * 2),
                    binary_column(symbols, row * CHUNKS * SYMBOLS),
                ],
                ["doc_id", "text_key", "n_shingles", "class_key", "signature"],
            )

    return run


def _index_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        flat = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
        parts = flat.reshape(-1, CHUNKS, SYMBOLS).astype(np.uint64) * _WEIGHTS
        keys = mix(parts.sum(axis=2, dtype=np.uint64)[:, :, None] - parts + _SALTS).reshape(len(parts), -1)
        nodes = batch.column("node").to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64).ravel()), pa.array(np.repeat(nodes, keys.shape[1]))], ["key", "node"]
        )


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets, bounds = shingle_sets(block.column("text"), width)
            shingles = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(sets.view(np.int64)))
            yield pa.RecordBatch.from_arrays([block.column("node"), shingles], ["node", "shingles"])

    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                a, b = (batch.column(c)[i].values.to_numpy() for c in ("left_set", "right_set"))
                if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
                    both = np.concatenate([a, b])
                    both.sort()
                    same = int(np.count_nonzero(both[1:] == both[:-1]))
                    keep[i] = 100 * same >= percent * (len(both) - same)
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("hub")], ["node", "hub"]).filter(pa.array(keep))

    return run


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (node, hub) whose full sets are similar enough."""
    left, right = sets.withColumnRenamed("shingles", "left_set"), sets.toDF("hub", "right_set")
    return pairs.join(left, "node").join(right, "hub").mapInArrow(_confirm(percent), "node bigint, hub bigint")


def _left_apart(members: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs (node, hub) of different components that may be similar, among nodes whose keys span several."""
    known = members.join(labels, "node")
    spread = known.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    nodes = known.join(spread, "key", "left_semi").select("node", "label").distinct()
    shingles = sets.join(nodes, "node").select("node", "label", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    counted = shingles.join(shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")), "shingle")
    own = Window.partitionBy("node")
    shared = F.col("n") > 1
    # Shingles that no other set has, and a bit for each other shingle, flipped when it occurs again.
    bit = F.expr("shiftleft(1L, cast(pmod(shiftrightunsigned(shingle, 8), 64) as int))")
    parity = [F.bit_xor(F.when(shared & (F.pmod("shingle", F.lit(_PARITY)) == k), bit).otherwise(F.lit(0))).over(own).alias(f"parity_{k}") for k in range(_PARITY)]
    alone = F.sum(F.when(shared, 0).otherwise(1)).over(own).alias("alone")
    rank = F.row_number().over(own.orderBy("n", "shingle")).alias("rank")
    # The smaller set shares more of its shingles, so that fewer of its first ones need indexing.
    least, most = F.ceil(percent * F.col("size") / 100), F.ceil(2 * percent * F.col("size") / (100 + percent))
    first = counted.select("*", rank, alone, *parity).where((F.col("rank") <= F.col("size") - least + 1) & shared).drop("n")
    smaller = first.where(F.col("rank") <= F.col("size") - most + 1).alias("a")
    larger = first.alias("b")
    ordered = F.struct("a.size", "a.node") < F.struct("b.size", "b.node")
    # Each shingle that only one of two sets has flips at most one bit, so this never exceeds their number.
    flipped = [F.bit_count(F.col(f"a.parity_{k}").bitwiseXOR(F.col(f"b.parity_{k}"))) for k in range(_PARITY)]
    apart = sum(flipped, F.col("a.alone") + F.col("b.alone"))
    near = (100 + percent) * apart <= (100 - percent) * (F.col("a.size") + F.col("b.size"))
    fits = (F.col("a.label") != F.col("b.label")) & ordered & (100 * F.col("a.size") >= percent * F.col("b.size")) & near
    pairs = smaller.join(larger, (F.col("a.shingle") == F.col("b.shingle")) & fits)
    return pairs.select("a.node", F.col("b.node").alias("hub")).distinct()


def _needed_texts(texts: DataFrame, sampled: DataFrame) -> DataFrame:
    """node and text of the sampled rows.

    A table of which text keys occur, folded to a fixed number of cells, first drops nearly all
    other texts where they are read; its size is bounded, so that every task can hold it.
    """
    cell = F.pmod("text_key", F.lit(_CELLS))
    bit = F.expr(f"shiftleft(1L, cast(pmod(text_key, {_CELLS}) % 63 as int))")
    cells = sampled.groupBy(F.floor(cell / 63).alias("word")).agg(F.bit_or(bit).alias("bits"))
    likely = texts.join(F.broadcast(cells), F.floor(cell / 63) == F.col("word")).where(F.col("bits").bitwiseAND(bit) != 0)
    wanted = sampled.select("node", F.col("doc_id").alias("sample_id"), F.col("text_key").alias("sample_key"))
    return likely.join(wanted, (F.col("text_key") == F.col("sample_key")) & F.col("doc_id").eqNullSafe(F.col("sample_id"))).select("node", "text")


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, text_key, n_shingles, group, component_id, kept.

    documents has doc_id and text; other columns are ignored. Documents are linked when their
    sets of width-word shingles (words split at white space, A-Z lowered) have a Jaccard
    similarity of at least percent / 100. component_id is the smallest doc_id that links lead to,
    kept tells whether it is the document's own; group numbers the component, and text_key is the
    text's hash by xxhash64, to tell rows of one id apart. A null or wordless text has no shingles and is
    linked with nothing, and has no group. Repeated rows are each returned.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    signed = texts.mapInArrow(
        _signatures(width), "doc_id bigint, text_key bigint, n_shingles bigint, class_key binary, signature binary"
    ).checkpoint()
    classes = (
        signed.where("n_shingles > 0")
        .groupBy("class_key")
        .agg(F.min(F.struct("doc_id", "text_key")).alias("sample"), F.min("doc_id").alias("smallest"), F.first("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )
    keys = classes.select("node", "signature").mapInArrow(_index_keys, "key bigint, node bigint")
    # The lowest value of key XOR node picks another member for every key, and gives it back.
    hubs = (
        keys.groupBy("key")
        .agg(F.min(F.col("key").bitwiseXOR(F.col("node"))).alias("lowest"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("key", F.col("lowest").bitwiseXOR(F.col("key")).alias("hub"))
    )
    members = keys.join(hubs, "key").checkpoint()
    compared = members.where("node != hub").select("node", "hub").distinct()

    sampled = members.select("node").distinct().join(classes.select("node", "sample.*"), "node")
    sets = _needed_texts(texts, sampled).mapInArrow(_sets(width), "node bigint, shingles array<bigint>").dropDuplicates(["node"]).checkpoint()
    release_shuffles(documents.sparkSession)
    links = _linked(compared, sets, percent).checkpoint()
    labels = _components(links, members).checkpoint()
    pending = _left_apart(members, labels, sets, percent).join(compared, ["node", "hub"], "left_anti")
    pending = pending.join(compared.toDF("hub", "node"), ["node", "hub"], "left_anti")
    late = _linked(pending, sets, percent).checkpoint()
    if not late.isEmpty():
        labels = merged_components(labels, late)

    named = classes.join(labels, "node", "left").select("class_key", "smallest", F.coalesce("label", "node").alias("group"))
    lowest = named.groupBy("group").agg(F.min("smallest").alias("component_id"))
    grouped = named.join(lowest, "group").select("class_key", "group", "component_id")
    found = signed.withColumn("class_key", F.when(F.col("n_shingles") > 0, F.col("class_key"))).join(grouped, "class_key", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select(
        "doc_id", "text_key", "n_shingles", "group", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def one_of_each_group(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """documents with one row of each group of near duplicates, that of the smallest doc_id.

    Groups are those of near_duplicate_groups. Rows without words belong to none and all stay.
    All columns are kept.
    """
    groups = near_duplicate_groups(documents, width, percent).checkpoint()
    row = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_key")
    chosen = groups.where(F.col("group").isNotNull()).groupBy("group").agg(F.min(row).alias("row")).select("row.doc_id", "row.text_key")
    wordless = groups.where(F.col("group").isNull()).select("doc_id", "text_key")
    own = F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0)), "text_key")
    keyed = documents.select(F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0)), F.xxhash64("text")).alias("row"), F.struct("*").alias("doc"))
    single = keyed.join(chosen.select(own.alias("row")), "row", "left_semi").dropDuplicates(["row"])
    return single.unionByName(keyed.join(wordless.select(own.alias("row")), "row", "left_semi")).select("doc.*")


def _components(links: DataFrame, members: DataFrame) -> DataFrame:
    """(node, label) of every member: the smallest node that links lead to."""
    joined = links.select("node", F.col("hub").alias("group")).unionByName(links.select(F.col("hub").alias("node"), F.col("hub").alias("group")))
    found = min_label_components(joined.select("node"), joined)
    return members.select("node").distinct().join(found, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def merged_components(labels: DataFrame, late: DataFrame) -> DataFrame:
    """labels after more links were found: only the components that these links touch are labelled anew."""
    ends = late.join(labels, "node").select("hub", F.col("label").alias("group"))
    ends = ends.join(labels.withColumnRenamed("node", "hub"), "hub").select(F.col("label").alias("node"), "group")
    links = ends.unionByName(ends.select(F.col("group").alias("node"), "group"))
    lower = min_label_components(links.select("node"), links).toDF("label", "lower")
    return labels.join(lower, "label", "left").select("node", F.coalesce("lower", "label").alias("label"))
