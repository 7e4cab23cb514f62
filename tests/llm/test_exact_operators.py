"""Exact duplicates, the Merkle manifest and hard negatives against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from starmart.llm import exact_dedup
from starmart.llm.exact_dedup import exact_duplicates
from starmart.llm.hard_negatives import mine_hard_negatives, whole_components
from starmart.llm.merkle import merkle_manifest, proof_digest

random.seed(5)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


LONG = "".join(random.choices("abcdefgh é", k=300_000))
TEXTS = [
    (1, "one two", "b"), (2, "one two", "a"), (3, "One two", "a"), (4, "", None), (5, None, "a"), (6, LONG, "a"), (7, LONG, "b"), (8, LONG[:-1] + "!", "b"),
    (9, "x" * 70_000, "b"), (10, "x" * 70_001, "b"), (11, " one two", "ä"), (12, "one two", None), (12, "one two", None), (None, "alone", "z"), (None, "one two", "z"),
] + [(20 + i, "common", "a") for i in range(300)]


@pytest.fixture(scope="module")
def texts(spark):
    """Rows with columns named as those that the operators make by themselves."""
    rows = spark.createDataFrame(TEXTS, "doc_id bigint, text string, source string")
    return rows.withColumns({"row": F.lit(1), "recipe": F.lit("r"), "tree": F.lit(2), "digest": F.lit("d"), "steps": F.lit(3)}).cache()


def test_exact_duplicates_match_equal_texts(texts):
    groups = {}
    for doc_id, text, _ in TEXTS:
        groups.setdefault(text or "", []).append(doc_id)
    rows = exact_duplicates(texts).collect()
    want = sorted((str(d), str(max(g, key=lambda i: -1 if i is None else i)), len(g), sha(t)) for t, g in groups.items() for d in g)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in rows) == want
    assert sorted(str(r.doc_id) for r in rows if r.kept) == sorted(str(max(g, key=lambda i: -1 if i is None else i)) for g in groups.values())


def test_clashing_identifiers_are_made_anew(spark, monkeypatch):
    """With the first key every chunk gets the same identifier."""
    honest = exact_dedup.identifier
    monkeypatch.setattr(exact_dedup, "identifier", lambda chunk, key: honest(chunk if key else b"", key))
    rows = exact_duplicates(spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.keep_id) for r in rows) == [(1, 3), (2, 2), (3, 3)]


def test_equal_passages_share_chunks():
    import pyarrow as pa

    first, second = exact_dedup._chunks(pa.array([LONG, "changed start " + LONG]))
    shared = {bytes(c) for c in first} & {bytes(c) for c in second}
    assert len(shared) > 0.9 * len(first) and all(len(c) <= exact_dedup.LONGEST for c in second)


def joined(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over nodes and every node's siblings on the way up."""
    proofs, members, level = [[] for _ in nodes], [[i] for i in range(len(nodes))], list(nodes)
    while len(level) > 1:
        runs = [range(i, min(i + 16, len(level))) for i in range(0, len(level), 16)]
        for run in runs:
            for n in run:
                for leaf in members[n]:
                    proofs[leaf] += [level[m] for m in run if m != n]
        members = [[leaf for n in run for leaf in members[n]] for run in runs]
        level = [sha("".join(level[n] for n in run)) for run in runs]
    return level[0], proofs


def expected_manifest(rows):
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for doc_id, text, source in rows:
        trees.setdefault(source, []).append((doc_id is not None, doc_id or 0, sha("".join(map(written, (doc_id, source, text)))), doc_id))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = {s: joined([leaf for _, _, leaf, _ in sorted(trees[s], key=lambda r: r[:3])]) for s in order}
    root, above = joined([subtrees[s][0] for s in order])
    return sorted(
        (str(doc_id), leaf, subtrees[s][0], root, sha("".join(subtrees[s][1][i] + above[k])))
        for k, s in enumerate(order) for i, (_, _, leaf, doc_id) in enumerate(sorted(trees[s], key=lambda r: r[:3]))
    )


@pytest.mark.parametrize("rows", [TEXTS, TEXTS[:1], TEXTS[:2], [(i, "t", str(i)) for i in range(40)]], ids=["all", "one row", "two trees", "many trees"])
def test_manifest_matches_trees_built_in_one_process(spark, rows):
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("arrived", F.upper("text"))
    found = merkle_manifest(table, ["doc_id", "source", "text"], "source", "doc_id", {"text": "arrived"}).withColumn("proof", proof_digest(F.col("steps"))).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in found) == expected_manifest(rows)
    changed = {str(d) for d, t, _ in rows if (t or "").upper() != (t or "")}
    assert {str(r.doc_id) for r in found if not r.verified} == changed
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_manifest_ignores_row_order_and_other_columns(texts):
    root = lambda t: merkle_manifest(t, ["doc_id", "text"], "source", "doc_id").first().root
    assert root(texts) == root(texts.repartition(5)) == root(texts.select("text", "source", "doc_id"))


def expected_negatives(rows, anchors, positives, negatives):
    rows = [r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[1])]
    dot = lambda a, b: max(-(2**63), min(2**63 - 1, sum(int(x) * int(y) for x, y in zip(a, b))))
    out = []
    for a_id, a, a_label in rows:
        if a_id % anchors:
            continue
        ranked = sorted((-dot(a, v), i, label) for i, v, label in rows if i != a_id)
        for p, p_id, label in [r for r in ranked if r[2] == a_label][:positives]:
            fits = [(s, i) for s, i, other in ranked if other != a_label and 30 * -p <= 100 * -s <= 90 * -p][:negatives]
            out += [(a_id, p_id, n, i, -p, -s) for n, (s, i) in enumerate(fits, 1)]
    return sorted(out)


def vectors(n: int, size: int, spread: int):
    rows = []
    for i in range(n):
        label = random.randrange(3)
        rows.append((i, [float(random.randint(-spread, spread) + spread * (k % 3 == label)) for k in range(size)], label))
    return rows


ODD_VECTORS = [(900, None, 1), (901, [1.0, None], 1), (902, [float("nan")], 1), (903, [float("inf")], 2), (904, [4.0], None), (None, [5.0], 1), (910, [], 1), (920, [9.0, 9.0], 2)]


@pytest.mark.parametrize(
    "rows", [vectors(600, 8, 20) + ODD_VECTORS, vectors(200, 4, 1) + [(1000 + i, [2.0, 1.0, 0.0, 1.0], i % 2) for i in range(300)], vectors(80, 5, 2**40), vectors(3, 2, 4)],
    ids=["mixed", "many ties", "beyond 64 bits", "few"],
)
def test_hard_negatives_match_full_ranking(spark, monkeypatch, rows):
    from starmart.llm import hard_negatives

    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "CHUNK_ANCHORS", 10)
    table = spark.createDataFrame(rows, "id long, vector array<double>, label int").withColumn("block", F.lit("x"))
    got = mine_hard_negatives(table, F.col("id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == expected_negatives(rows, 10, 5, 10)


def test_components_are_rounded_down(spark):
    vector = [0.5, -0.001, 3 / 256, 1e30, float("inf"), None]
    found = spark.createDataFrame([(vector,)], "v array<float>").select(whole_components(F.col("v"), 256)).first()[0]
    assert found[:3] == [128.0, -1.0, 3.0] and found[3] > 2e32 and found[4:] == [float("inf"), None]


def test_walks_end_early_and_stay_exact():
    """Short vectors behind long ones are never reached, and results are those of all rows."""
    import numpy as np

    from starmart.llm import hard_negatives

    rows = np.array([[1000.0 - i, 1.0] for i in range(500)] + [[1.0, 0.0]] * 100_000)
    ids, labels = np.arange(len(rows)), np.zeros(len(rows), int)
    reached = hard_negatives.highest_scores(rows, hard_negatives._lengths(rows), rows[:1], np.array([1.0, 0.0]))
    assert (reached >= rows[:, 0]).all()
    limit = np.iinfo(np.int64)
    walked = hard_negatives.walk(
        rows, ids, labels, rows[:1], ids[:1], labels[:1], np.array([[limit.min]]), np.array([[limit.max]]), True, 3, np.array([1.0, 0.0])
    )
    (_, _, found, _), = walked
    assert sorted(found) == [1, 2, 3]


def test_empty_tables_give_no_rows(spark):
    texts = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert exact_duplicates(texts).isEmpty()
    assert merkle_manifest(texts, ["doc_id", "text"], "source", "doc_id").isEmpty()
    assert mine_hard_negatives(spark.createDataFrame([], "id long, vector array<double>, label int"), F.lit(True)).isEmpty()
