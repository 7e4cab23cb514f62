"""Customer identity resolution and person spend against a brute-force union-find."""

from __future__ import annotations

from decimal import Decimal

import pytest

from starmart.jobs import identity
from starmart.jobs.common import star_from_source
from starmart.operators.components import min_label_components
from starmart.plans.mart import sales_mart
from tests.conftest import data_root

SAMPLES = ["sf0.001", "sf0.01", "odd"]


def _norm(x):
    return (x or "").strip().lower()


def _components(customers):
    parent = {c["customer_key"]: c["customer_key"] for c in customers}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_by = {}
    for c in customers:
        keys = []
        if _norm(c["customer_email"]):
            keys.append(("e", _norm(c["customer_email"])))
        if _norm(c["customer_full_name"]) and (c["customer_postal_code"] or ""):
            keys.append(("n", _norm(c["customer_full_name"]), c["customer_postal_code"]))
        for k in keys:
            if k in first_by:
                union(first_by[k], c["customer_key"])
            else:
                first_by[k] = c["customer_key"]
    members = {}
    for k in parent:
        members.setdefault(find(k), []).append(k)
    return {k: (min(m), len(m)) for m in members.values() for k in m}


@pytest.mark.parametrize("sample", SAMPLES)
def test_persons_match_union_find(spark, sample):
    source = f"{data_root()}/{sample}"
    customers = [r.asDict() for r in star_from_source(spark, source).dim_customer.collect()]
    got = {r.customer_key: (r.person_key, r.person_size) for r in identity.customer_identity_resolution(spark, source).collect()}
    assert got == _components(customers)


def test_components_of_a_long_chain(spark):
    n = 64
    nodes = spark.createDataFrame([(f"k{i:03d}",) for i in range(n)], "node string")
    links = spark.createDataFrame(
        [(f"k{i:03d}", f"g{i}") for i in range(n - 1)] + [(f"k{i + 1:03d}", f"g{i}") for i in range(n - 1)],
        "node string, group string",
    )
    labels = {r.node: r.label for r in min_label_components(nodes, links).collect()}
    assert set(labels.values()) == {"k000"}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_person_summary_matches_python(spark, sample):
    source = f"{data_root()}/{sample}"
    star = star_from_source(spark, source)
    persons = {r.customer_key: r.person_key for r in identity.customer_identity_resolution(spark, source).collect()}
    file_of = {r.customer_key: r.source_file for r in star.dim_customer.collect()}
    agg = {}
    for r in sales_mart(star).select("customer_key", "sale_total_price").collect():
        p = agg.setdefault(persons[r.customer_key], {"keys": set(), "orders": 0, "total": None})
        p["keys"].add(r.customer_key)
        p["orders"] += 1
        if r.sale_total_price is not None:
            p["total"] = (p["total"] or Decimal(0)) + r.sale_total_price
    got = {r.person_key: r for r in identity.person_sales_summary(spark, source).collect()}
    assert set(got) == set(agg)

    def order(v):
        return ((v["total"] is None, -(v["total"] or 0)), -v["orders"])

    for pk, v in agg.items():
        g = got[pk]
        assert (g.customer_keys, g.orders_count, g.total_purchase_amount) == (len(v["keys"]), v["orders"], v["total"])
        assert g.files == len({file_of[k] for k in v["keys"]})
        assert g.person_spend_rank == 1 + sum(1 for w in agg.values() if order(w) < order(v))


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_purchase_streaks_match_a_walk_over_each_persons_months(spark, sample):
    source = f"{data_root()}/{sample}"
    star = star_from_source(spark, source)
    person = {r.customer_key: r.person_key for r in identity.customer_identity_resolution(spark, source).collect()}
    months = {}
    for r in sales_mart(star).select("customer_key", "year", "month", "sale_total_price").collect():
        months.setdefault(person[r.customer_key], {}).setdefault(r.year * 12 + r.month - 1, []).append(r.sale_total_price)
    want = []
    for key, active in months.items():
        streaks = []
        for m in sorted(active):
            if not streaks or m != streaks[-1][-1] + 1:
                streaks.append([])
            streaks[-1].append(m)
        for before, streak in zip([None, *streaks], streaks):
            totals = [t for m in streak for t in active[m]]
            priced = [t for t in totals if t is not None]
            gap = streak[0] - before[-1] - 1 if before else None
            want.append((key, streak[0], streak[-1], len(streak), len(totals), sum(priced, Decimal(0)) if priced else None, gap))
    index = lambda d: d.year * 12 + d.month - 1
    got = [(r.person_key, index(r.streak_start), index(r.streak_end), *tuple(r)[3:]) for r in identity.customer_purchase_streaks(spark, source).collect()]
    assert sorted(got, key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])
