"""Late and interrupted deliveries end with the same rows as orderly ones, and no lost value goes unreported."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import types as T

from starmart.jobs import merging
from starmart.schema import SALES_COLUMNS, SALES_FIELDS
from starmart.sources import csv
from starmart.sources.tables import Warehouse


def _land(folder, drop_id: int, name: str, records: list[dict[str, str]]) -> None:
    """A delivered file made up for the test; fields not given are empty."""
    os.makedirs(f"{folder}/drop_id={drop_id}")
    with open(f"{folder}/drop_id={drop_id}/{name}", "w", encoding="utf-8") as out:
        for record in [{c: c for c in SALES_COLUMNS}, *records]:
            out.write(",".join(f'"{record[c]}"' if c in record else "" for c in SALES_COLUMNS) + "\n")


def _deliveries(spark, rows):
    return spark.createDataFrame(rows, "drop_id bigint, file_name string, delivered_at timestamp")


def test_values_that_load_as_null_are_those_reported(spark, tmp_path):
    texts = ["5", " 5", "5 ", "+5", "-5", "1,234", "1,234.50", "1e1", "5.", ".5", "x", "1d", "99999999999999999", "12.345", ","]
    numbers = [(name, dtype) for name, dtype in SALES_FIELDS if not isinstance(dtype, T.StringType)]
    fields = [("id", numbers[0][1]), ("sale_total_price", dict(numbers)["sale_total_price"])]
    _land(tmp_path, 1, "a.csv", [{name: text} for name, _ in fields for text in texts])
    deliveries = _deliveries(spark, [(1, "a.csv", dt.datetime(2021, 1, 1))])
    loaded = csv.sales_records(csv.scan_latest(spark, str(tmp_path), deliveries)).collect()
    lost = {n for n, row in enumerate(loaded, 1) if row[fields[(n - 1) // len(texts)][0]] is None}
    reported = csv.malformed_records(spark, str(tmp_path), deliveries).collect()
    assert {r.record_number for r in reported} == lost and {r.problem for r in reported} == {"bad_value"}
    assert 2 in lost and len(texts) + 7 not in lost


def test_an_older_delivery_that_arrives_late_replaces_nothing(spark, tmp_path):
    for drop_id in (1, 2, 3):
        _land(tmp_path, drop_id, "a.csv", [{"id": str(drop_id)}] * drop_id)
    deliveries = _deliveries(spark, [(d, "a.csv", dt.datetime(2021, 1, d)) for d in (1, 2, 3)])
    table = merging.merged_raw_table(Warehouse(spark), f"t_{uuid.uuid4().hex[:8]}")
    for arrived in ("drop_id = 2", "drop_id = 1", "drop_id <= 2"):
        merging.apply_csv_drops(spark, table, str(tmp_path), deliveries.where(arrived))
        assert [r.id for r in table.rows().collect()] == [2, 2]
    assert [tuple(r)[1:] for r in merging.csv_merge_summary(table).collect()] == [(2, dt.datetime(2021, 1, 2), 2, 1)]
    merging.apply_csv_drops(spark, table, str(tmp_path), deliveries)
    assert [r.id for r in table.rows().collect()] == [3, 3, 3]
