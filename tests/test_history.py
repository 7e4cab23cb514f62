"""Recorded refreshes, differences between tables by key, and erasure, on small made-up rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starmart.jobs import erasure, history
from starmart.operators.changes import changed_rows
from starmart.operators.joins import split_by_possible_match
from starmart.schema import RAW_SCHEMA
from starmart.sources.history import RefreshHistory
from starmart.sources.tables import Warehouse


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_tables_go_back_to_a_recorded_refresh_together(spark, tmp_path):
    history = RefreshHistory(Warehouse(spark, str(tmp_path)))
    names, recorded = ["raw.kept_a", "dwh.kept_b"], []
    for n in (3, 5):
        history.wh.write(spark.range(n), "raw", "kept_a")
        history.wh.write(spark.range(n).selectExpr("id", "'x' AS text") if n == 5 else spark.range(n), "dwh", "kept_b")
        recorded.append(history.record(names))
    assert history.table(recorded[1], "dwh.kept_b").columns == ["id", "text"]
    for refresh, n in zip(recorded + recorded[:1], (3, 5, 3)):
        history.restore(refresh)
        assert [history.wh.table(*t.split(".")).count() for t in names] == [n, n]
    assert history.wh.table("dwh", "kept_b").columns == ["id"]


def test_a_damaged_version_leaves_all_tables_as_they_are(spark, tmp_path):
    history = RefreshHistory(Warehouse(spark, str(tmp_path)))
    for n in (3, 5):
        for name in ("kept_a", "kept_b"):
            history.wh.write(spark.range(n), "raw", name)
        if n == 3:
            first, folder = history.record(["raw.kept_a", "raw.kept_b"]), history.wh.location("raw", "kept_b").removeprefix("file:")
    damaged = next(f for f in sorted(os.listdir(folder), reverse=True) if f.startswith("part-") and spark.read.parquet(f"{folder}/{f}").count())
    os.remove(f"{folder}/{damaged}")
    with pytest.raises(RuntimeError, match="raw.kept_b"):
        history.restore(first)
    assert history.wh.table("raw", "kept_a").count() == history.wh.table("raw", "kept_b").count() == 5


def test_changed_rows_name_the_columns_that_differ(spark):
    table = lambda rows: spark.createDataFrame(rows, "k string, n int, a string, b int")
    before = table([("same", 1, None, 1), ("gone", 1, "x", 1), (None, 1, "x", 1), ("to null", 1, "x", 1), ("both", 1, "x", 1), ("both", 2, "x", 1)])
    after = table([("same", 1, None, 1), ("new", 1, "x", 1), (None, 1, "y", 1), ("to null", 1, None, 1), ("both", 1, "z", 2), ("both", 2, "x", 1)])
    found = {(r.k, r.n): (r.change, r.changed_columns) for r in changed_rows(before, after, ["k", "n"]).collect()}
    assert found == {
        ("gone", 1): ("removed", []), ("new", 1): ("added", []), (None, 1): ("changed", ["a"]), ("to null", 1): ("changed", ["a"]), ("both", 1): ("changed", ["a", "b"]),
    }
    assert changed_rows(after, after, ["k", "n"]).isEmpty()


def test_creating_a_table_keeps_versions_that_another_session_stored(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.write(spark.range(4), "raw", "reopened")
    earlier = wh.table("raw", "reopened")
    spark.sql("DROP TABLE raw.reopened")
    wh.create_table("raw", "reopened", RAW_SCHEMA)
    assert wh.table("raw", "reopened").count() == 0 and earlier.count() == 4


def test_only_rows_that_may_be_of_erased_customers_are_joined(spark):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("name"), F.lit(1).alias("n"))
    wanted = spark.createDataFrame([("7",), ("500",), ("not there",), (None,)], "wanted string")
    affected, others = split_by_possible_match(rows.unionByName(rows.limit(10)), F.col("name"), F.col("wanted"), wanted)
    assert {"7", "500"} <= {r.name for r in affected.collect()} and affected.count() < 10
    assert affected.count() + others.count() == 1010
    none = split_by_possible_match(rows, F.col("name"), F.col("wanted"), wanted.where("false"))
    assert [part.count() for part in none] == [0, 1000]
