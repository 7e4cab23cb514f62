"""Approximate queries and the preview sample, checked against exact brute force within their bounds."""

from __future__ import annotations

import math

import duckdb
import pytest

from starmart.jobs import approximate, delivery
from starmart.jobs.star import with_star
from tests.conftest import data_root

SAMPLES = ["sf0.001", "sf0.01", "odd"]


def _duck(source: str, sql: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW mock_sales AS SELECT * FROM read_parquet('{source}/mock_sales.parquet')")
    rows = con.sql(sql).fetchall()
    con.close()
    return rows


@pytest.mark.parametrize("sample", SAMPLES)
def test_distinct_customers_within_five_percent(spark, sample):
    source = f"{data_root()}/{sample}"
    got = {r.store_name: r.approx_customers for r in approximate.approx_distinct_customers_by_store(spark, source).collect()}
    exact = dict(
        _duck(source, with_star("SELECT s.store_name, count(DISTINCT f.customer_key) FROM fact_sales f JOIN dim_store s USING (store_key) GROUP BY 1"))
    )
    assert set(got) == set(exact)
    for name, n in exact.items():
        if n < 100:
            assert got[name] == n, name
        else:
            assert abs(got[name] - n) <= 0.05 * n, name


@pytest.mark.parametrize("sample", SAMPLES)
def test_quantiles_rank_within_one_percent(spark, sample):
    source = f"{data_root()}/{sample}"
    got = {r.product_category: r for r in approximate.approx_sale_total_quantiles(spark, source).collect()}
    groups = {}
    for cat, v in _duck(source, "SELECT product_category, sale_total_price FROM mock_sales WHERE sale_total_price IS NOT NULL"):
        groups.setdefault(cat, []).append(v)
    assert set(got) == set(groups)
    for cat, values in groups.items():
        values.sort()
        n = len(values)
        assert got[cat].rows == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = getattr(got[cat], name)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (cat, name)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (cat, name)


@pytest.mark.parametrize("sample", SAMPLES)
def test_sample_is_reproducible_and_near_one_percent(spark, sample):
    source = f"{data_root()}/{sample}"
    a = delivery.sampled_sales_by_file(spark, source)
    b = delivery.sampled_sales_by_file(spark, source).repartition(7)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    assert len(a.columns) == 51
    kept = dict(a.groupBy("source_file").count().collect())
    for f, n in _duck(source, "SELECT source_file, count(*) FROM mock_sales GROUP BY 1"):
        k = kept.get(f, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1, (f, k, n)
