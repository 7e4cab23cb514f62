"""The layered warehouse: table listing, stored sort order and the month-partitioned export."""

from __future__ import annotations

import glob
import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from starmart.jobs import reports, star
from starmart.sources.tables import Warehouse
from tests.conftest import data_root

WIDTHS = {
    "raw.mock_data": 51,
    "dwh.dim_customer": 13,
    "dwh.dim_seller": 9,
    "dwh.dim_product": 18,
    "dwh.dim_store": 9,
    "dwh.dim_supplier": 9,
    "dwh.dim_date": 7,
    "dwh.fact_sales": 11,
    "analytics.product_sales_report": 12,
    "analytics.customer_sales_report": 12,
    "analytics.time_sales_report": 10,
    "analytics.store_sales_report": 11,
    "analytics.supplier_sales_report": 10,
    "analytics.product_quality_report": 13,
}


def test_layers_and_raw_table_are_created_once(spark):
    wh = Warehouse(spark)
    wh.create_layers()
    wh.create_layers()
    from starmart.schema import RAW_SCHEMA

    wh.create_table("raw", "mock_data", RAW_SCHEMA)
    wh.create_table("raw", "mock_data", RAW_SCHEMA)
    assert wh.exists("raw", "mock_data")


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_sorted_write_stores_files_in_key_order(spark, sample):
    reports.sorted_report_write(spark, f"{data_root()}/{sample}").count()
    folder = os.path.dirname(Warehouse(spark).table("analytics", "product_sales_report").inputFiles()[0])
    keys = []
    for f in sorted(glob.glob(os.path.join(folder.removeprefix("file:"), "part-*.parquet"))):
        t = pq.read_table(f, columns=["product_sales_rank", "product_key"])
        keys.extend(zip(t.column(0).to_pylist(), t.column(1).to_pylist()))
    as_sortable = [((r is not None, r or 0), (k is not None, k or "")) for r, k in keys]
    assert as_sortable == sorted(as_sortable)
    assert len(keys) > 0


def test_a_result_stays_readable_after_its_table_is_replaced(spark, sf0001):
    first = star.dim_date(spark, sf0001)
    rows = first.count()
    star.dim_date(spark, sf0001)
    assert len(first.collect()) == rows


def test_a_failed_write_leaves_the_table_as_it_was(spark):
    wh = Warehouse(spark)
    wh.write(spark.range(3), "raw", "kept")
    with pytest.raises(Exception):
        wh.write(spark.range(5).selectExpr("raise_error('made up for this test') AS id"), "raw", "kept")
    assert wh.table("raw", "kept").count() == 3


def test_jobs_that_replace_a_table_at_once_all_succeed(spark):
    wh = Warehouse(spark)
    with ThreadPoolExecutor(4) as pool:
        written = list(pool.map(lambda n: wh.write(spark.range(n), "raw", "shared"), (1, 2, 3, 4)))
    assert written == [1, 2, 3, 4]
    assert wh.table("raw", "shared").count() in written
