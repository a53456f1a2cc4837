"""Test each report against small, hand-calculated examples, including boundary cases."""

import math
from datetime import date, datetime, time, timedelta

import pytest

from tests.tables import (
    make_calendar_rows,
    date_range,
    make_sale,
    stock,
    write_warehouse,
)
from tillstock.catalog import discover_queries
from tillstock.defaults import RUN_DATE

# Consecutive dates starting on the Monday of 2021 week 1; the previous week is 2020 week 53.
DATES = date_range(date(2021, 1, 4), 70)
LAST_YEAR = date(2020, 12, 30)
WEEK_1 = (2021, 1)
WEEK_2 = (2021, 2)
WEEK_3 = (2021, 3)
WEEK_53 = (2020, 53)


def at(day, hour=23, second=0):
    return datetime.combine(day, time(hour, 0, second))


def days_before_run(days):
    return RUN_DATE - timedelta(days)


@pytest.fixture
def expect(spark, tmp_path):
    """Assert a query's output for given sales and inventory, with three stores and two products."""

    def assert_query_result(query_name, expected, sales=(), inventory=()):
        product_attrs = {"category_name": "Tea", "list_price": 2.5}
        warehouse_dir = write_warehouse(
            tmp_path,
            pos_sales=sales,
            store_inventory=inventory,
            fiscal_calendar=make_calendar_rows(date_range(date(2020, 12, 28), 77)),
            stores=[{"store_key": key, "region_name": "North"} for key in (1, 2, 3)],
            products=[{"prod_key": key, **product_attrs} for key in (1, 2)],
        )
        actual = discover_queries()[query_name](spark, warehouse_dir).collect()
        assert len(actual) == len(expected), actual
        for row in expected:
            approx_row = tuple(
                pytest.approx(v) if isinstance(v, float) else v for v in row
            )
            assert approx_row in list(map(tuple, actual))

    return assert_query_result


def test_stockout_spells_end_on_in_stock_or_missing_day(expect):
    flags = {5: 1, 6: 1, 7: 1, 8: 0, 10: 1, 12: 0}
    inventory = [stock(DATES[day], 0, flag) for day, flag in flags.items()] + [
        stock(DATES[6], 3, 0)
    ]
    expected = [
        (1, 1, DATES[5], DATES[7], 3, True),
        (1, 1, DATES[10], DATES[10], 1, False),
    ]
    expect("stockout_spells", expected, inventory=inventory)


def test_lost_sales_use_same_weekday_baseline(expect):
    inventory = [
        stock(DATES[0], 5),
        stock(DATES[7], 0, 1),
        stock(DATES[8], 0, 1),
        stock(DATES[14], 5),
    ]
    sales = [make_sale(DATES[0], 3, 30), make_sale(DATES[7], 1, 4)]
    expect("lost_sales_estimate", [(*WEEK_2, 1, 1, 1, 15, 4, 11)], sales, inventory)


def test_no_reorder_alert_when_stock_lasts_exactly_until_delivery(expect):
    qty_by_age = {27: 56, 28: 99}
    sales = [
        make_sale(days_before_run(age), qty_by_age[age], prod_key=key)
        for age in qty_by_age
        for key in (1, 2)
    ]
    delivery = {"next_delivery_dt": RUN_DATE + timedelta(3)}
    inventory = [
        stock(RUN_DATE, 6, **delivery),
        stock(RUN_DATE, 5.5, prod_key=2, **delivery),
    ]
    expect("reorder_alerts", [(1, 2, RUN_DATE, 5.5, 56, 3, 0.5)], sales, inventory)


def test_stock_transfer_breaks_donor_ties_by_lowest_store_key(expect):
    inventory = [
        stock(DATES[0], 0, 1),
        *(stock(DATES[0], 7, store_key=key) for key in (3, 2)),
    ]
    inventory += [stock(DATES[0], 99, store_key=404), stock(DATES[1], 0, 1)]
    expect(
        "stock_transfer_candidates",
        [(DATES[0], 1, 1, "North", 2, 2, 7)],
        inventory=inventory,
    )


def test_gaps_are_filled_only_between_inventory_counts(expect):
    inventory = [
        stock(DATES[0], 4),
        stock(DATES[0], 5),
        stock(DATES[2], 3),
        stock(DATES[3], None),
    ]
    days = [
        (DATES[0], 5, DATES[0], False),
        (DATES[1], 5, DATES[0], True),
        (DATES[2], 3, DATES[2], False),
    ]
    expect("inventory_gap_fill", [(1, 1, *day) for day in days], inventory=inventory)


def test_closing_stock_is_valued_at_latest_prior_price(expect):
    sales = [make_sale(LAST_YEAR, 1, 2), make_sale(LAST_YEAR, 3, 10)]
    sales += [make_sale(DATES[1], -1, -9), make_sale(DATES[3], 1, 7)]
    inventory = [stock(DATES[0], 9), stock(DATES[2], 4)]
    expect(
        "week_end_stock_value",
        [(*WEEK_1, 1, 1, DATES[2], 4, LAST_YEAR, 3, 12)],
        sales,
        inventory,
    )


def test_dead_stock_is_flagged_at_exactly_28_days_without_sales(expect):
    sales = [
        make_sale(days_before_run(28), 1),
        make_sale(days_before_run(2), -1),
        make_sale(days_before_run(27), 1, prod_key=2),
    ]
    inventory = [stock(days_before_run(1), 4, prod_key=key) for key in (1, 2)]
    expect(
        "dead_stock",
        [(1, 1, days_before_run(1), 4, days_before_run(28), 28, 10)],
        sales,
        inventory,
    )


def test_phantom_stock_counts_only_store_trading_days(expect):
    def make_daily_sales(key, selling_days):
        return [make_sale(day, 1, prod_key=key) for day in DATES[:selling_days]]

    sales = [
        *make_daily_sales(1, 10),
        make_sale(DATES[15], -1),
        *make_daily_sales(2, 16),
        *make_daily_sales(3, 20),
    ]
    inventory = [stock(day, 6, prod_key=key) for day in DATES[:25] for key in (1, 2)]
    expect(
        "phantom_stock",
        [(1, 1, DATES[24], 6, DATES[9], 20, 10, 10, 1 / 1024)],
        sales,
        inventory,
    )


def test_turnover_includes_only_sales_on_days_with_inventory_counts(expect):
    inventory = [stock(DATES[0], 12, waste_qty=1), stock(DATES[1], -5)]
    sales = [make_sale(DATES[0], 4), make_sale(DATES[1], -1), make_sale(DATES[2], 50)]
    expect(
        "turnover_and_waste",
        [(2021, 1, 1, "Tea", 2, 12, 3, 1, 4, 25)],
        sales,
        inventory,
    )


def test_supply_quantiles_are_exact_for_small_input(expect):
    sales = [make_sale(DATES[0], 2, store_key=key) for key in range(1, 6)]
    inventory = [stock(DATES[0], 2 * key, store_key=key) for key in range(1, 7)]
    expect("approx_supply_quantiles", [(*WEEK_1, "Tea", 5, 1, 3, 5)], sales, inventory)


def test_smoothed_demand_decays_in_week_without_sales(expect):
    inventory = [stock(DATES[0], 20), stock(DATES[14], 14)]
    expected = [(*WEEK_1, 1, 1, 10, 10, 20, 2), (*WEEK_3, 1, 1, 0, 7.0, 14, 2.0)]
    expect(
        "smoothed_weeks_of_supply",
        expected,
        [make_sale(DATES[0], 10), make_sale(DATES[7], 99)],
        inventory,
    )


def test_shrinkage_requires_inventory_counts_on_consecutive_days(expect):
    inventory = [
        stock(DATES[0], 10),
        stock(DATES[1], 6, waste_qty=1),
        stock(DATES[2], 11),
        stock(DATES[4], 0),
    ]
    expect(
        "stock_shrinkage",
        [(*WEEK_1, 1, 1, 2, 1, 1, 5)],
        [make_sale(DATES[1], 2)],
        inventory,
    )


def test_delivery_delay_is_measured_from_first_promised_date(expect):
    orders_by_day = {
        0: (5, DATES[2]),
        1: (None, None),
        3: (8, DATES[5]),
        6: (0, None),
        7: (2, None),
    }
    inventory = [
        stock(DATES[day], 1, inventory_on_order_qty=qty, next_delivery_dt=promised_date)
        for day, (qty, promised_date) in orders_by_day.items()
    ]
    expected = [
        (1, 1, DATES[0], 8, DATES[2], 2, DATES[6], 4),
        (1, 1, DATES[7], 2, None, 0, None, None),
    ]
    expect("delivery_delays", expected, inventory=inventory)


def test_revenue_overview_groups_undated_sales_under_null_period(expect):
    sales = [
        make_sale(DATES[0], 1, 10, sales_cost=5, ship_cost=1),
        make_sale(None, 1, None, sales_cost=2),
    ]
    dated = (10, 5, 1, 6, 4, 40)
    undated = (0, 2, 0, 2, -2, None)
    periods = [
        ("year", 2021, None, None),
        ("month", 2021, 1, None),
        ("week", 2021, None, 1),
    ]
    expected = [(*period, *dated) for period in periods]
    expected += [(level, None, None, None, *undated) for level, *_ in periods]
    expected += [("total", None, None, None, 10, 7, 1, 8, 2, 20)]
    expect("revenue_expense_overview", expected, sales)


def test_region_category_profit_maps_unknown_store_to_null_region(expect):
    sales = [
        make_sale(DATES[0], 1, 10, sales_cost=6),
        make_sale(DATES[0], 1, 5, store_key=404),
    ]
    groups = [
        ("region_category", "North", "Tea", 10, 6, 4),
        ("region_category", None, "Tea", 5, 0, 5),
        ("region", "North", None, 10, 6, 4),
        ("region", None, None, 5, 0, 5),
        ("category", None, "Tea", 15, 6, 9),
        ("all", None, None, 15, 6, 9),
    ]
    expect("region_category_profit", [(2021, 1, *group) for group in groups], sales)


def test_weekly_trend_spans_year_boundary_and_empty_week(expect):
    expected = [
        (1, *WEEK_53, 30, None, None, 30, 30),
        (1, *WEEK_1, 0, 30, -100, 15, 0),
        (1, *WEEK_2, 6, 0, None, 12, 6),
    ]
    expect(
        "store_weekly_trend",
        expected,
        [make_sale(LAST_YEAR, 1, 30), make_sale(DATES[7], 1, 6)],
    )


def test_profit_bridge_decomposes_change_into_four_effects(expect):
    sales = [
        make_sale(LAST_YEAR, 10, 50, sales_cost=30),
        make_sale(DATES[0], 12, 72, sales_cost=36, ship_cost=6),
        make_sale(LAST_YEAR, 1, 7, prod_key=2),
        make_sale(DATES[0], 1, 2, prod_key=None),
        make_sale(DATES[14], 1, 9),
    ]
    expect("store_profit_bridge", [(1, *WEEK_1, 27, 32, 4, 12, -6, -5)], sales)


def test_scorecard_ranks_ties_equally_and_includes_inactive_stores(expect):
    inventory = [
        stock(DATES[day], 2, day, store_key=key, waste_qty=1)
        for day in (0, 1)
        for key in (1, 2)
    ]
    sales = [make_sale(DATES[0], 2, 8, sales_cost=5), make_sale(DATES[1], 2.01, 12)]
    expected = [
        (1, None, "North", 20, 5, 75, 2, 1, 1, 2, 50, 1),
        (2, None, "North", 0, 0, None, 2, 1, 0, 2, 50, 1),
        (3, None, "North", 0, 0, None, 0, 0, 0, 0, None, None),
    ]
    expect("store_management_scorecard", expected, sales, inventory)


def test_discount_counts_as_leakage_only_on_known_non_promotion_days(expect):
    inventory = [stock(DATES[day], 5, promotion_flg=day) for day in (0, 1)]
    sales = [
        make_sale(day, 2, 9, sales_price=5, discount=0.1, sales_cost=9)
        for day in DATES[:3]
    ]
    sales += [make_sale(DATES[0], 1, 3, sales_cost=3.5), make_sale(DATES[0], -1, -4)]
    expect(
        "store_margin_leakage", [(*WEEK_1, 1, 5, 1, 1, 1, 0.5, 1, 4)], sales, inventory
    )


def test_hourly_baskets_use_earliest_valid_time_per_receipt(expect):
    receipt_times = [(1, 1000), (1, 959), (1, 860), (2, 900), (3, 2400)]
    sales = [
        make_sale(DATES[1], 1, 3, trans_id=trans_id, trans_time=hhmm)
        for trans_id, hhmm in receipt_times
    ]
    expect(
        "store_hourly_baskets",
        [(1, 2, 9, 2, 4, 12, 6), (1, 2, None, 1, 1, 3, 3)],
        sales,
    )


def test_value_at_exactly_five_deviations_is_not_an_outlier(expect):
    sales = [
        make_sale(day, qty)
        for day, qty in zip(DATES[::7], [5, 9, 9, 10, 10, 11, 11, 15.01])
    ]
    expect("weekly_sales_outliers", [(2021, 8, 1, 1, 15.01, 10, 1, 5.01)], sales)


def test_distinct_basket_counts_are_not_summed_across_stores(expect):
    sales = [make_sale(DATES[0], 1), make_sale(DATES[0], 1, store_key=2)]
    sales += [make_sale(DATES[0], 1, prod_key=None, trans_id=2)]
    expected = [
        ("store_month", 1, 2021, 1, 2, 2, 1),
        ("store_month", 2, 2021, 1, 1, 1, 1),
        ("store", 1, None, None, 2, 2, 1),
        ("store", 2, None, None, 1, 1, 1),
        ("month", None, 2021, 1, 3, 2, 1),
        ("total", None, None, None, 3, 2, 1),
    ]
    expect("approx_distinct_baskets", expected, sales)


def test_quality_report_counts_failures_per_check(expect):
    sales = [make_sale(DATES[0], 1, 5, sales_cost=3, sales_mgrn=2.01)] * 2
    sales += [
        make_sale(None, 1, store_key=404),
        make_sale(date(2000, 1, 1), 1, prod_key=None),
    ]
    inventory = [
        stock(DATES[0], 0, 0),
        stock(DATES[0], -1, 1),
        stock(DATES[0], None, 0, prod_key=404),
    ]
    sales_failures = {"unlisted_date": 1, "unknown_store": 1, "unknown_product": 0}
    sales_failures |= {"null_key": 2, "margin_mismatch": 2, "repeated_row": 1}
    inventory_failures = {"unlisted_date": 0, "unknown_store": 0, "unknown_product": 1}
    inventory_failures |= {"repeated_key": 1, "negative_stock": 1, "flag_mismatch": 1}
    expected = [("pos_sales", *failure, 4) for failure in sales_failures.items()]
    expected += [
        ("store_inventory", *failure, 3) for failure in inventory_failures.items()
    ]
    expect("input_quality_report", expected, sales, inventory)


def test_sales_quarantine_allows_returns_and_lists_all_reasons(expect):
    sales = [
        make_sale(DATES[0], -1, -2),
        make_sale(None, 1, None, store_key=404, prod_key=None),
    ]
    expect(
        "sales_quarantine",
        [(1, None, 404, None, 1, None, "date,store,product,measure")],
        sales,
    )


def test_inventory_count_conflicts_with_different_count_loaded_at_same_time_or_later(
    expect,
):
    cases = [
        (DATES[0], 5, 0, 1, "conflict"),
        (DATES[0], 6, 0, 2, "conflict"),
        (DATES[0], 5, 0, 3, ""),
        (DATES[0], None, 0, 4, "measure"),
        (DATES[1], 5, 0, 1, "conflict"),
        (DATES[1], -1, 0, 1, "negative,flag,conflict"),
        (DATES[2], 0, 1, 1, ""),
        (DATES[2], 0, 1, 1, ""),
        (date(2030, 1, 1), 1, 2, 1, "date,flag"),
    ]
    inventory, expected = [], []
    for day, qty, flag, hour, reasons in cases:
        inventory.append(
            stock(day, qty, flag, inventory_on_order_qty=0, loaded_at=at(day, hour))
        )
        expected += (
            [(day, 1, 1, qty, 0, flag, at(day, hour), reasons)] if reasons else []
        )
    expect("inventory_quarantine", expected, inventory=inventory)


def test_overstatement_is_reported_only_when_recount_is_lower(expect):
    loads = [(0, 9, 1), (0, 7, 2), (1, 7, 1), (1, 9, 2), (2, 4, 1), (2, 4, 2)]
    inventory = [
        stock(DATES[day], qty, loaded_at=at(DATES[day], hour))
        for day, qty, hour in loads
    ]
    expect("recount_corrections", [(*WEEK_1, 1, 3, 2, 1, 2)], inventory=inventory)


def test_full_weekly_coverage_requires_sales_and_seven_inventory_counts(expect):
    inventory = [stock(day, 1) for day in [*DATES[:13], DATES[14]]]
    sales = [make_sale(day, 1) for day in (LAST_YEAR, DATES[0], DATES[7], DATES[13])]
    expected = [
        (*WEEK_53, 1, 1, "no_stock", 1, 0, 1),
        (*WEEK_2, 1, 1, "partial_week", 2, 6, 1),
        (*WEEK_3, 1, 1, "no_sales", 0, 1, 0),
    ]
    expect("weekly_coverage_gaps", expected, sales, inventory)


def test_feed_gaps_are_bounded_by_reported_days(expect):
    sales = [
        make_sale(DATES[0], 1),
        make_sale(DATES[1], None, prod_key=None),
        make_sale(DATES[4], 1),
    ]
    expect(
        "store_feed_gaps",
        [("sales", 1, DATES[2], DATES[3], 2)],
        sales,
        [stock(DATES[2], 1)],
    )


def test_late_arrival_p99_excludes_slowest_one_percent(expect):
    sales = [
        make_sale(DATES[0], 1, loaded_at=at(DATES[delay]))
        for delay in [1] * 98 + [2, 30]
    ]
    expect("late_arrival_profile", [("sales", 1, 100, 2, 2, 30)], sales)


def test_load_at_exactly_3am_cutoff_is_on_time(expect):
    sales = [
        make_sale(DATES[0], 1, 5, loaded_at=at(DATES[7], 3, second))
        for second in (0, 1)
    ]
    sales += [make_sale(DATES[0], 1, 5, prod_key=2, loaded_at=at(DATES[7], 3))]
    restated = (*WEEK_1, 1, 1, "revised", 1, 1, 5, 2, 10, DATES[7])
    expect("weekly_sales_restatements", [restated], sales)


def test_promotion_lift_includes_in_stock_days_without_sales(expect):
    inventory = [
        stock(DATES[day], 5, int(day == 3), promotion_flg=int(day > 1))
        for day in range(4)
    ]
    sales = [
        make_sale(DATES[0], 4, sales_mgrn=8),
        make_sale(DATES[2], 6, sales_mgrn=3),
        make_sale(DATES[3], 99),
    ]
    expect("promotion_lift", [(1, 1, 2, 6, 2, 3, 4, 3)], sales, inventory)


def test_price_elasticity_is_estimated_within_store_product(expect):
    sales = [
        make_sale(DATES[0], 9, 9),
        make_sale(DATES[7], 1, 2),
        make_sale(DATES[0], 50, 5000, prod_key=2),
    ]
    expect("price_elasticity", [("Tea", 3, -math.log2(9))], sales)


def test_substitution_controls_for_store_weekday_and_promotion(expect):
    # Product 2's stockout on one regular Monday adds 3 units. Its stockouts on high-volume days
    # have no comparable baseline, so they are not evidence of substitution.
    qty_by_day = {0: 2, 7: 5, 14: 2, 21: 90, 5: 40, 12: 40}
    stockout_days = (7, 21, 5, 12)
    promo_day = 21
    inventory = [
        stock(DATES[day], 9, promotion_flg=int(day == promo_day)) for day in qty_by_day
    ]
    inventory += [stock(DATES[day], 0, 1, prod_key=2) for day in stockout_days * 2]
    inventory.append(stock(DATES[0], 0, 1, prod_key=2, store_key=2))
    sales = [make_sale(DATES[day], qty) for day, qty in qty_by_day.items()]
    expect("substitution_on_stockout", [(1, "Tea", 6, 4, 3.0, 1.0)], sales, inventory)
