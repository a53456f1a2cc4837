"""Test the weekly fact table on small inputs with hand-calculated expected values."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.comparison import (
    assert_matches_reference_sql,
    assert_same_rows,
    row_multiset,
)
from tests.tables import (
    make_calendar_rows,
    date_range,
    make_sale,
    stock,
    write_warehouse,
)
from tillstock.catalog import discover_queries
from tillstock.fact.as_coded import weekly_fact_as_coded
from tillstock.fact.as_of import facts_as_of
from tillstock.fact.reconciliation import fact_reconciliation
from tillstock.fact.weekly import weekly_fact
from tillstock.schemas import CALENDAR_SCHEMA, INVENTORY_SCHEMA, SALES_SCHEMA
from tillstock.sources.warehouse import filter_through_date

WEEK_DAYS = date_range(date(2020, 12, 28), 7)
MONDAY, TUESDAY, WEDNESDAY = WEEK_DAYS[:3]


@pytest.fixture
def inputs(frame):
    calendar_df = frame(make_calendar_rows(WEEK_DAYS), CALENDAR_SCHEMA)
    return lambda sales, inventory: (
        frame(sales, SALES_SCHEMA),
        frame(inventory, INVENTORY_SCHEMA),
        calendar_df,
    )


def test_weekly_fact_computes_all_metrics(inputs):
    costs = {"sales_cost": 4, "ship_cost": 0.5}
    sales = [
        make_sale(MONDAY, 10, 30, **costs),
        make_sale(MONDAY, 9, 27, **costs),
        make_sale(TUESDAY, 1, 3),
    ]
    inventory = [
        stock(MONDAY, 9),
        stock(MONDAY, 2),
        stock(TUESDAY, 0, flag=1),
        stock(WEDNESDAY, 40, inventory_on_order_qty=6),
    ]
    assert weekly_fact(*inputs(sales, inventory)).first().asDict() == {
        "yr_num": 2020,
        "wk_num": 53,
        "store_key": 1,
        "prod_key": 1,
        "total_sales_qty": 20,
        "total_sales_amt": 60,
        "avg_sales_price": 3,
        "inventory_on_hand_qty": 40,
        "inventory_on_order_qty": 6,
        "total_weekly_cost": 9,
        "out_of_stock_pct": 100 / 7,
        "total_low_stock_impact": 3,
        "potential_low_stock_impact": (30 - 9) + (3 - 0),
        "no_stock_impact": 3,
        "low_stock_instances": 2,
        "no_stock_instances": 1,
        "weeks_on_hand_supply": 2,
    }


def test_sales_with_null_week_keep_avg_price_but_do_not_match_inventory(inputs):
    unmatched_date = date(2000, 1, 1)
    input_dfs = inputs(
        [make_sale(unmatched_date, 1, 5), make_sale(None, 1, 7)],
        [stock(unmatched_date, 0, flag=1)],
    )
    columns = ("wk_num", "total_sales_amt", "avg_sales_price", "no_stock_impact")
    assert row_multiset(weekly_fact(*input_dfs), *columns) == {(None, 12, 6, None): 1}
    assert row_multiset(weekly_fact_as_coded(*input_dfs), *columns) == {
        (None, 12, None, None): 1
    }


def test_as_coded_fact_fans_out_to_128_rows_when_both_flags_vary(inputs):
    sales = [make_sale(MONDAY, 1, 2), make_sale(TUESDAY, 1, 3)]
    input_dfs = inputs(sales, [stock(MONDAY, 5), stock(TUESDAY, 0, flag=1)])
    impacts = row_multiset(weekly_fact_as_coded(*input_dfs), "total_low_stock_impact")
    assert impacts == {(0,): 32, (1,): 64, (2,): 32}
    totals = row_multiset(
        fact_reconciliation(*input_dfs), "fact_rows", "source_amt", "fact_amt"
    )
    assert totals == {(128, 5, 640): 1}


def test_flags_do_not_cause_fan_out_when_sales_have_no_matching_inventory(inputs):
    input_dfs = inputs(
        [make_sale(WEDNESDAY, 2, 6)], [stock(MONDAY, 0, flag=1), stock(TUESDAY, 10)]
    )
    columns = ("total_low_stock_impact", "no_stock_instances", "weeks_on_hand_supply")
    assert row_multiset(weekly_fact_as_coded(*input_dfs), *columns) == {
        (None, None, 5): 1
    }
    assert row_multiset(fact_reconciliation(*input_dfs), "fact_rows") == {(1,): 1}


@pytest.mark.parametrize(
    "name",
    [
        "weekly_fact",
        "no_stock_impact",
        "total_low_stock_impact",
        "weekly_coverage_gaps",
    ],
)
def test_handles_long_short_and_interleaved_fiscal_weeks(spark, tmp_path, name):
    days = date_range(MONDAY, 16)
    week_numbers = [1] * 9 + [2, 1, 2, 3, 2, 1, 4]
    warehouse_dir = write_warehouse(
        tmp_path,
        fiscal_calendar=[
            row | {"yr_num": 2021, "wk_num": week_number}
            for row, week_number in zip(make_calendar_rows(days), week_numbers)
        ],
        pos_sales=[make_sale(day, day.day % 4, day.day) for day in days],
        store_inventory=[stock(day, day.day % 3, day.day % 2) for day in days[1:-1]],
    )
    assert_matches_reference_sql(
        discover_queries()[name](spark, warehouse_dir), name, warehouse_dir
    )


def test_facts_as_of_matches_separate_build_per_run_date(hostile):
    midweek = date(2020, 12, 15)
    same_week = date(2020, 12, 17)
    sunday = date(2021, 1, 10)
    run_dates = [sunday, midweek, same_week, midweek]
    facts_df = facts_as_of(
        hostile.sales, hostile.inventory, hostile.calendar, run_dates
    ).cache()
    for run_date in set(run_dates):
        expected = weekly_fact(
            filter_through_date(hostile.sales, "trans_dt", run_date),
            filter_through_date(hostile.inventory, "cal_dt", run_date),
            hostile.calendar,
        )
        assert_same_rows(
            facts_df.where(col("run_date") == run_date).drop("run_date"), expected
        )
    facts_df.unpersist()
