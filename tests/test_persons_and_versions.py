"""Contact records, the anonymised export and product versions against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from starmart.jobs import identity, versions
from starmart.jobs.common import keyed_sales, mock_sales, star_from_source
from starmart.jobs.history import corrected_sales
from starmart.operators.versions import first_versions, next_versions
from starmart.plans.identity import CONTACT_TEXTS
from starmart.plans.mart import sales_mart
from starmart.plans.star import build_star, with_sale_keys
from starmart.sources.tables import Warehouse
from tests.conftest import data_root

SAMPLES = ["odd", "sf0.001"]


@pytest.mark.parametrize("sample", SAMPLES)
def test_master_records_take_each_field_from_its_latest_sale(spark, sample):
    source = f"{data_root()}/{sample}"
    person = {r.customer_key: r.person_key for r in identity.customer_identity_resolution(spark, source).collect()}
    sales = defaultdict(list)
    for r in keyed_sales(spark, source).select("customer_key", "date_key", "customer_age", *CONTACT_TEXTS).collect():
        sales[person[r.customer_key]].append(r)

    def chosen(rows, field):
        values = Counter()
        for r in rows:
            value = r[field].strip(" ") if isinstance(r[field], str) else r[field]
            value = value.lower() if field == "customer_email" and value else value
            if value not in (None, ""):
                values[r.date_key or 0, value] += 1
        day = max((d for d, _ in values), default=None)
        ranked = [(-n, v.encode() if isinstance(v, str) else v, v) for (d, v), n in values.items() if d == day]
        return min(ranked)[2] if ranked else None

    got = identity.person_master_records(spark, source).collect()
    assert len(got) == len(sales)
    for r in got:
        rows = sales[r.person_key]
        assert r.customer_keys == len({x.customer_key for x in rows})
        assert int(r.last_sale_date.strftime("%Y%m%d") if r.last_sale_date else 0) == max(x.date_key or 0 for x in rows)
        assert all(r[c] == chosen(rows, c) for c in ["customer_age", *CONTACT_TEXTS])


@pytest.mark.parametrize("sample", SAMPLES)
def test_export_shows_no_buyer_among_fewer_than_five_persons(spark, sample):
    source = f"{data_root()}/{sample}"
    star = star_from_source(spark, source)
    person = {r.customer_key: r.person_key for r in identity.customer_identity_resolution(spark, source).collect()}
    sales = sales_mart(star).select("customer_key", "product_name", "product_category", "year", "month", "sale_quantity", "sale_total_price").collect()
    buyers, shown = {r.customer_key for r in sales}, {}
    values = {
        r.customer_key: (r.customer_country, r.customer_postal_code and r.customer_postal_code[:2], None if r.customer_age is None else r.customer_age // 10 * 10)
        for r in star.dim_customer.collect()
    }
    for level, columns in enumerate([(0, 1, 2), (0, 2), (0,), ()], 1):
        groups = defaultdict(set)
        for b in buyers - set(shown):
            groups[tuple(values[b][i] if i in columns else None for i in range(3))].add(b)
        for group, members in groups.items():
            if len({person[b] for b in members}) >= 5:
                shown.update({b: (level, *group) for b in members})
    want = Counter((*shown[r.customer_key], *r[1:]) for r in sales if r.customer_key in shown)
    assert Counter(tuple(r) for r in identity.anonymised_sales_export(spark, source).collect()) == want


@pytest.mark.parametrize("sample", SAMPLES)
def test_product_versions_follow_corrected_files(spark, sample):
    source = f"{data_root()}/{sample}"
    products = [build_star(with_sale_keys(s(spark, source))).dim_product for s in (mock_sales, corrected_sales)]
    first, second = ({r.product_key: tuple(r)[1:] for r in p.collect()} for p in products)
    want = {(k, 1, 1, None if second.get(k) == a else 2, *a) for k, a in first.items()}
    want |= {(k, 1 + (k in first), 2, None, *a) for k, a in second.items() if first.get(k) != a}
    got = versions.product_version_history(spark, source)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want) and set(rows) == want
    for refresh, again in enumerate(products, 1):
        versions.record_products(Warehouse(spark), again, refresh)
    assert {tuple(r) for r in Warehouse(spark).table("dwh", versions.TABLE).collect()} == want


def test_versions_of_rows_that_change_leave_and_return(spark):
    rows = lambda *values: spark.createDataFrame(list(values), "k string, a int, b string")
    history = first_versions(rows(("x", 1, None), ("y", 1, "p"), ("z", None, None)), "k", 1)
    history = next_versions(history, rows(("x", 1, None), ("y", 2, "p")), "k", 2)
    history = next_versions(history, rows(("x", None, None), ("y", 2, "p"), ("z", None, None)), "k", 3)
    assert {tuple(r) for r in history.select("k", "version", "valid_from", "valid_to", "a", "b").collect()} == {
        ("x", 1, 1, 3, 1, None), ("x", 2, 3, None, None, None), ("y", 1, 1, 2, 1, "p"), ("y", 2, 2, None, 2, "p"), ("z", 1, 1, 2, None, None), ("z", 2, 3, None, None, None),
    }
