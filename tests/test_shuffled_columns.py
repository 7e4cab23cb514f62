"""Plans over the star move few columns and rows between tasks."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from starmart.jobs import corrections, history
from starmart.jobs.common import keyed_sales, mock_sales, star_from_source
from starmart.plans.analyses import sales_cube
from starmart.plans.identity import master_records
from starmart.plans.mart import sales_mart


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_a_dimension_is_joined_only_where_its_columns_are_read(spark, sf0001):
    mart = sales_mart(star_from_source(spark, sf0001))
    spend = _plan(mart.groupBy("customer_key").agg(F.sum("sale_total_price")))
    assert not any(c in spend for c in ("product_name", "customer_email", "store_city", "supplier_country"))
    named = _plan(mart.select("product_name"))
    assert "product_name" in named and "store_city" not in named


def test_the_cube_sums_sales_before_it_makes_subtotals(spark, sf0001):
    plan = _plan(sales_cube(star_from_source(spark, sf0001)))
    assert "Expand" not in plan, "every sale was copied once for each kind of subtotal"


@pytest.mark.parametrize("hidden", [0, 3])
def test_customers_in_several_parts_count_once_in_a_subtotal(spark, sf0001, hidden):
    star = star_from_source(spark, sf0001)
    rows = sales_cube(star).where(" and ".join(["all_countries", "all_categories", "all_years"][:hidden]) or "true").collect()
    buyers = star.fact_sales.where("date_key is not null").select("customer_key").distinct().count()
    total = [r for r in rows if r.all_countries and r.all_categories and r.all_years]
    assert [r.customers for r in total] == [buyers]


def test_equal_sales_are_counted_before_they_are_split_into_fields(spark, sf0001):
    persons = spark.createDataFrame([], "customer_key string, person_key string, person_size bigint")
    plan = _plan(master_records(keyed_sales(spark, sf0001), persons))
    assert "Aggregate" in plan[plan.rindex("Generate"):]


@pytest.fixture
def no_small_tables(spark):
    """Spark then plans joins as it does when it expects both sides to be large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sales_of_corrected_files_are_left_out_without_a_shuffle(spark, sf0001, no_small_tables):
    assert "SortMergeJoin" not in _plan(history.corrected_sales(spark, sf0001))


def test_stored_rows_of_other_files_are_taken_over_without_a_shuffle(spark, sf0001, no_small_tables):
    sales, resent = mock_sales(spark, sf0001), history.resent_sales(spark, sf0001)
    assert "SortMergeJoin" not in _plan(corrections._replaced(sales, resent, resent.select("source_file").distinct()))
