"""The global rank's range-partitioned path against brute force, with ties, NULLs and mixed directions."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from starmart.operators.ranking import add_global_rank, asc, desc


def _sort_value(v, key):
    # Spark's order: NULL first ascending, last descending, unless the key says otherwise.
    nulls_first = key.nulls_go_first
    if v is None:
        return (0,) if nulls_first else (2,)
    return (1, -v if key.descending else v)


def _brute(rows, keys, dense):
    def tup(r):
        return tuple(_sort_value(r[k.column], k) for k in keys)

    tuples = sorted({tup(r) for r in rows})
    out = []
    for r in rows:
        t = tup(r)
        if dense:
            out.append(1 + sum(1 for u in tuples if u < t))
        else:
            out.append(1 + sum(1 for s in rows if tup(s) < t))
    return out


@pytest.mark.parametrize("dense", [False, True])
@pytest.mark.parametrize("seed", [1, 2])
def test_range_path_matches_brute_force(spark, dense, seed):
    rnd = random.Random(seed)
    rows = [
        {
            "id": i,
            "a": rnd.choice([None, *range(12)]),
            "b": rnd.choice([None, Decimal("1.50"), Decimal("2.00"), Decimal("-3.25")]),
        }
        for i in range(400)
    ]
    rows += [{"id": 1000 + i, "a": 5, "b": Decimal("2.00")} for i in range(150)]  # one hot tie group
    df = spark.createDataFrame([(r["id"], r["a"], r["b"]) for r in rows], "id int, a int, b decimal(6,2)")
    for keys in ([desc("a"), desc("b")], [asc("a", nulls_first=False), desc("b", nulls_first=True)]):
        got = {r.id: r.r for r in add_global_rank(df, keys, "r", dense=dense).collect()}
        want = dict(zip((r["id"] for r in rows), _brute(rows, keys, dense)))
        assert got == want
