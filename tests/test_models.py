"""Test model accuracy on holdout periods and model behaviour on synthetic data with known effects."""

import random
from collections import Counter
from datetime import date, datetime, time, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit, spark_partition_id

from tests.comparison import assert_same_rows
from tests.tables import (
    make_calendar_rows,
    date_range,
    make_sale,
    stock,
    write_warehouse,
)
from tillstock.defaults import RUN_DATE, TRAINING_CUTOFF
from tillstock.functions.measures import total
from tillstock.models import backtest, queries
from tillstock.models.diagnosis import mismanaged_store_diagnosis
from tillstock.models.forecast import weekly_demand_forecast
from tillstock.models.linear import fit_glm
from tillstock.models.risk import stockout_risk
from tillstock.operators.periods import inner_join_calendar
from tillstock.schemas import (
    CALENDAR_SCHEMA,
    FACT_KEY,
    INVENTORY_SCHEMA,
    SALES_SCHEMA,
    STORE_PRODUCT_KEY,
    STORE_PRODUCT_DAY_KEY,
    STORES_SCHEMA,
)
from tillstock.sources.warehouse import Warehouse, filter_through_date
from tillstock.stock.movements import delivery_delays

HISTORY_DATES = date_range(RUN_DATE - timedelta(55), 56)

# Maps each query to its key columns and a SQL predicate that every output row must satisfy.
OUTPUT_CONSTRAINTS = {
    "weekly_demand_forecast": (FACT_KEY, "forecast_qty BETWEEN 0 AND 1e9"),
    "forecast_accuracy_by_horizon": (
        ["cutoff_dt", "horizon", "category_name"],
        "if(demand_qty = 0, isnull(error), error + 1e-9 >= abs(bias))",
    ),
    "stockout_risk": (STORE_PRODUCT_DAY_KEY, "risk BETWEEN 0 AND 1"),
    "product_demand_segments": (["prod_key"], "segment BETWEEN 1 AND 4"),
    "mismanaged_store_diagnosis": (
        ["store_key"],
        "NOT is_mismanaged OR findings <> ''",
    ),
    "replenishment_plan": (
        STORE_PRODUCT_KEY,
        "order_qty < 1e9 AND (order_qty > 0) = isnotnull(order_dt)",
    ),
    "replenishment_backtest": (
        STORE_PRODUCT_KEY,
        "planned_out_days <= counted_days AND planned_lost_qty >= 0",
    ),
}


@pytest.mark.parametrize("warehouse", ["hostile_dir", "empty_dir"])
@pytest.mark.parametrize("name", OUTPUT_CONSTRAINTS)
def test_output_constraints_hold_for_edge_cases_and_empty_tables(
    request, spark, name, warehouse
):
    key_cols, constraint = OUTPUT_CONSTRAINTS[name]
    result_df = getattr(queries, name)(spark, request.getfixturevalue(warehouse))
    rows = result_df.select(*key_cols, expr(constraint).alias("holds")).collect()
    assert bool(rows) == (warehouse == "hostile_dir")
    assert len(set(rows)) == len(rows) and all(row.holds for row in rows)


def get_feeds_as_of(warehouse, as_of_date):
    sales_df = filter_through_date(warehouse.sales, "trans_dt", as_of_date)
    return sales_df, filter_through_date(warehouse.inventory, "cal_dt", as_of_date)


def test_forecast_beats_naive_baseline_without_data_leakage(spark, sample_dir):
    forecast = queries.weekly_demand_forecast(spark, sample_dir).toArrow()
    forecast_pdf = forecast.to_pandas()
    error = (forecast_pdf.forecast_qty - forecast_pdf.actual_qty).abs().sum()
    assert error < (forecast_pdf.naive_qty - forecast_pdf.actual_qty).abs().sum()

    warehouse = Warehouse(spark, sample_dir)
    input_dfs = get_feeds_as_of(warehouse, TRAINING_CUTOFF)
    as_of_forecast_df = weekly_demand_forecast(
        *input_dfs, warehouse.calendar, TRAINING_CUTOFF
    )
    assert_same_rows(
        as_of_forecast_df.drop("actual_qty"), forecast.drop_columns("actual_qty")
    )


def test_forecast_reports_actuals_for_every_store_product_with_prior_sales(
    spark, hostile
):
    week_by_date = {
        row.cal_dt: (row.yr_num, row.wk_num) for row in hostile.calendar.collect()
    }
    sales = hostile.sales.dropna(subset=[*STORE_PRODUCT_KEY, "trans_dt"]).collect()
    store_products, weekly_qty = set(), Counter()
    for sale in sales:
        store_product = sale.store_key, sale.prod_key
        weekly_qty[week_by_date.get(sale.trans_dt), store_product] += (
            sale.sales_qty or 0
        )
        if sale.trans_dt <= TRAINING_CUTOFF:
            store_products.add(store_product)

    result_df = queries.weekly_demand_forecast(spark, hostile.folder).drop(
        "forecast_qty"
    )
    assert sorted(result_df.collect()) == sorted(
        (
            *week,
            *store_product,
            float(weekly_qty[week, store_product]),
            float(weekly_qty[(2020, 53), store_product]),
        )
        for week in [(2021, 1), (2021, 2), (2021, 3), (2021, 4)]
        for store_product in store_products
    )


def test_accuracy_report_matches_point_in_time_forecast(spark, sample_dir):
    report_pdf = queries.forecast_accuracy_by_horizon(
        spark, sample_dir, cutoffs=2
    ).toPandas()
    cutoff = TRAINING_CUTOFF - timedelta(28)
    warehouse = Warehouse(spark, sample_dir)
    assert set(report_pdf.cutoff_dt) == {cutoff, TRAINING_CUTOFF}
    assert (
        (report_pdf.naive_error - report_pdf.error) * report_pdf.demand_qty
    ).sum() > 0

    sales_df, inventory_df = get_feeds_as_of(warehouse, cutoff)
    matched_sales_df = inner_join_calendar(
        sales_df, warehouse.calendar, "trans_dt", periods=()
    )
    as_of_forecast_pdf = weekly_demand_forecast(
        matched_sales_df, inventory_df, warehouse.calendar, cutoff
    ).toPandas()
    report_by_horizon = report_pdf[report_pdf.cutoff_dt == cutoff].groupby("horizon")
    forecast_by_week = as_of_forecast_pdf.groupby(["yr_num", "wk_num"])
    assert list(report_by_horizon.shelves.sum()) == list(forecast_by_week.size())
    assert list(report_by_horizon.forecast_qty.sum()) == pytest.approx(
        list(forecast_by_week.forecast_qty.sum())
    )


def test_accuracy_matches_naive_baseline_with_one_week_of_history(spark, tmp_path):
    sales = [
        make_sale(HISTORY_DATES[-2 - 7 * weeks_ago], qty)
        for weeks_ago, qty in enumerate([2, 0, 4, 16, 4])
    ]
    warehouse_dir = write_warehouse(
        tmp_path, pos_sales=sales, fiscal_calendar=make_calendar_rows(HISTORY_DATES)
    )
    report_df = queries.forecast_accuracy_by_horizon(
        spark, warehouse_dir, cutoffs=1
    ).orderBy("horizon")
    actual = report_df.select("demand_qty", "error", "naive_error", "bias").collect()
    expected = [
        (16, 0.75, 0.75, -0.75),
        (4, 0, 0, 0),
        (0, None, None, None),
        (2, 1, 1, 1),
    ]
    assert list(map(tuple, actual)) == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]


def test_stockout_risk_auc_and_calibration_on_holdout(spark, sample_dir):
    risk_pdf = queries.stockout_risk(spark, sample_dir).toPandas()
    positives = risk_pdf.ran_out.sum()
    negatives = (~risk_pdf.ran_out).sum()
    concordant_pairs = (
        risk_pdf.risk.rank()[risk_pdf.ran_out].sum() - positives * (positives + 1) / 2
    )
    assert concordant_pairs / (positives * negatives) >= 0.68
    assert risk_pdf.risk.mean() == pytest.approx(risk_pdf.ran_out.mean(), abs=0.05)


def test_stockout_risk_uses_future_data_only_for_labels(hostile):
    as_of_date = date(2021, 1, 8)
    full_df = stockout_risk(
        hostile.sales, hostile.inventory, TRAINING_CUTOFF, as_of_date
    )
    as_of_df = stockout_risk(
        *get_feeds_as_of(hostile, as_of_date), TRAINING_CUTOFF, as_of_date
    )
    assert_same_rows(as_of_df.drop("ran_out"), full_df.drop("ran_out"))

    daily_rows = (
        hostile.inventory.groupBy(*STORE_PRODUCT_DAY_KEY)
        .max("out_of_stock_flg")
        .collect()
    )
    flags = {
        (store, product, snapshot_date): flag
        for store, product, snapshot_date, flag in daily_rows
    }
    assert sorted(full_df.drop("risk").collect()) == sorted(
        (
            *key,
            snapshot_date,
            any(flags.get((*key, day)) == 1 for day in date_range(snapshot_date, 8)),
        )
        for (*key, snapshot_date), flag in flags.items()
        if flag == 0 and TRAINING_CUTOFF < snapshot_date <= as_of_date
    )


@pytest.mark.parametrize("family", ["gaussian", "binomial"])
def test_glm_shrinks_less_toward_baseline_with_more_training_data(spark, family):
    scores = []
    for sample_size in (0, 2, 200):
        training_df = spark.range(sample_size).selectExpr(
            "id % 2 AS feature", "1 AS outcome"
        )
        score_expr = fit_glm(
            training_df, "outcome", [col("feature")], family, lit(-1.0)
        )
        scores.append(spark.range(1).toDF("feature").select(score_expr).first()[0])
    assert scores[0] == pytest.approx(-1) and scores[0] < scores[1] < scores[2]


def test_segments_are_compact_and_assign_products_to_nearest_centroid(
    spark, large_sample_dir
):
    segments_pdf = queries.product_demand_segments(spark, large_sample_dir).toPandas()
    profiles = segments_pdf.filter(like="share_")
    centroids = profiles.groupby(segments_pdf.segment).mean()
    squared_distances = (
        (profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_squared_distances = squared_distances[
        np.arange(len(segments_pdf)), segments_pdf.segment - 1
    ]

    assert list(centroids.index) == [1, 2, 3, 4]
    assert np.mean(assigned_squared_distances == squared_distances.min(axis=1)) >= 0.95
    assert (
        assigned_squared_distances.sum()
        <= 0.35 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_diagnosis_flags_mismanaged_store_and_controls_for_product_mix(spark, tmp_path):
    mismanaged_store = 1
    perishables_store = 2
    perishables = range(4)
    rng, sales, inventory = random.Random(8), [], []
    for store in range(1, 13):
        for product in perishables if store == perishables_store else range(10):
            store_product = {"store_key": store, "prod_key": product}
            incident_rate = (0.2 if product in perishables else 0.03) * (
                3 if store == mismanaged_store else 1
            )
            for day in HISTORY_DATES:
                is_out_of_stock, waste_qty = (
                    int(rng.random() < incident_rate) for _ in range(2)
                )
                sales.append(make_sale(day, 2, 6, sales_cost=4, **store_product))
                inventory.append(
                    stock(day, 9, is_out_of_stock, waste_qty=waste_qty, **store_product)
                )
    warehouse_dir = write_warehouse(
        tmp_path,
        pos_sales=sales,
        store_inventory=inventory,
        fiscal_calendar=make_calendar_rows(HISTORY_DATES),
        stores=[{"store_key": store, "store_type": "Market"} for store in range(1, 13)],
    )

    (flagged,) = (
        queries.mismanaged_store_diagnosis(spark, warehouse_dir)
        .where("is_mismanaged")
        .collect()
    )
    assert flagged.store_key == mismanaged_store
    assert "sold out" in flagged.findings and "threw away" in flagged.findings
    assert "spent" not in flagged.findings


def test_diagnosis_uses_margin_when_inventory_is_missing(hostile, frame):
    costs = {store: 9 if store == 1 else 6 for store in range(1, 11)}
    sales = [
        make_sale(RUN_DATE, 1, 10_000, sales_cost=1000 * c, store_key=s)
        for s, c in costs.items()
    ]
    input_dfs = (
        frame(sales, SALES_SCHEMA),
        frame([], INVENTORY_SCHEMA),
        frame(make_calendar_rows(HISTORY_DATES), CALENDAR_SCHEMA),
    )
    rows = mismanaged_store_diagnosis(
        *input_dfs, hostile.stores, hostile.products
    ).collect()
    assert len(rows) == 10 and all(row.thin_evidence for row in rows)
    (flagged,) = [row for row in rows if row.is_mismanaged]
    assert flagged.store_key == 1 and flagged.findings.startswith(
        "spent 90.0% of revenue"
    )


def test_benchmark_changes_smoothly_with_peer_group_size(hostile, frame):
    store_types = [
        *["chain"] * 60,
        *(f"one of {size}" for size in (6, 7, 8, 9) for _ in range(size)),
    ]
    stores = [
        {"store_key": key, "store_type": store_type}
        for key, store_type in enumerate(store_types)
    ]
    costs = [6000 if store_type == "chain" else 7000 for store_type in store_types]
    sales = [
        make_sale(RUN_DATE, 1, 10_000, sales_cost=c, store_key=key)
        for key, c in enumerate(costs)
    ]
    input_dfs = (
        frame(sales, SALES_SCHEMA),
        frame([], INVENTORY_SCHEMA),
        frame(make_calendar_rows(HISTORY_DATES), CALENDAR_SCHEMA),
    )
    diagnosis_pdf = mismanaged_store_diagnosis(
        *input_dfs, frame(stores, STORES_SCHEMA), hostile.products
    ).toPandas()
    deltas = np.diff(
        diagnosis_pdf.groupby("store_type").goods_cost_expected_pct.max().drop("chain")
    )
    assert all((deltas > 0) & (deltas < 0.5))


def test_stores_flagged_in_autumn_have_higher_winter_stockout_rate(
    spark, large_sample_dir
):
    warehouse = Warehouse(spark, large_sample_dir)
    autumn_end = date(2020, 11, 30)
    dimensions = warehouse.calendar, warehouse.stores, warehouse.products
    diagnosis_df = mismanaged_store_diagnosis(
        *get_feeds_as_of(warehouse, autumn_end), *dimensions
    )
    winter_df = warehouse.inventory.where(col("cal_dt") > autumn_end).join(
        diagnosis_df, "store_key"
    )
    stockout_rates = dict(
        winter_df.groupBy("is_mismanaged").avg("out_of_stock_flg").collect()
    )
    assert stockout_rates[True] > 1.5 * stockout_rates[False]


def test_reorder_points_meet_target_service_level_on_holdout(spark, large_sample_dir):
    plans_df = queries.replenishment_plan(spark, large_sample_dir, TRAINING_CUTOFF)
    days_after_cutoff = datediff("trans_dt", lit(TRAINING_CUTOFF))
    in_lead_time_window = days_after_cutoff.between(1, F.round("lead_days") + 1)
    demand_pdf = (
        plans_df.where("order_qty > 0")
        .join(Warehouse(spark, large_sample_dir).sales, list(STORE_PRODUCT_KEY))
        .groupBy(*STORE_PRODUCT_KEY, "reorder_point", "service_level")
        .agg(total("sales_qty", where=in_lead_time_window).alias("demand"))
        .toPandas()
    )
    is_covered = demand_pdf.demand <= demand_pdf.reorder_point
    assert is_covered.mean() == pytest.approx(demand_pdf.service_level.mean(), abs=0.05)


def make_store_product_history(
    store, demand=(4,), on_hand=10, lead_days=2, waste=0, days=HISTORY_DATES, product=1
):
    """Build sales and inventory rows for a store-product pair with a 14-day order cycle."""
    sales = []
    inventory = []
    store_product = {"store_key": store, "prod_key": product}
    for i, day in enumerate(days):
        qty = demand[i % len(demand)]
        on_order = 50 * (i % 14 < lead_days)
        sales.append(make_sale(day, qty, 3 * qty, sales_cost=2 * qty, **store_product))
        snapshot = stock(day, on_hand, inventory_on_order_qty=on_order, waste_qty=waste)
        inventory.append(snapshot | store_product)
    return sales, inventory


@pytest.fixture(scope="module")
def plan(spark, tmp_path_factory):
    """Return replenishment plans for a baseline and for scenarios that each vary one input."""
    scenarios = {
        "plain": {},
        "erratic": {"demand": (0, 8)},
        "erratic and perishable": {"demand": (0, 8), "waste": 3},
        "slow supplier": {"lead_days": 6},
        "well stocked": {"on_hand": 52},
        "overstocked": {"on_hand": 900},
        "unsold": {"demand": (0,)},
        "stale": {"days": HISTORY_DATES[:40]},
        "retired": {"product": 2},
    }
    histories = [
        make_store_product_history(store, **overrides)
        for store, overrides in enumerate(scenarios.values())
    ]
    warehouse_dir = write_warehouse(
        tmp_path_factory.mktemp("shelves"),
        pos_sales=[sale for sales, _ in histories for sale in sales],
        store_inventory=[
            snapshot for _, inventory in histories for snapshot in inventory
        ],
        fiscal_calendar=make_calendar_rows(HISTORY_DATES),
        products=[{"prod_key": 2, "status_name": "retired"}],
    )
    rows = (
        queries.replenishment_plan(spark, warehouse_dir).orderBy("store_key").collect()
    )
    return dict(zip(scenarios, rows, strict=True))


def test_plan_orders_when_stock_reaches_reorder_point(plan):
    baseline = plan["plain"]
    well_stocked = plan["well stocked"]
    assert (baseline.daily_demand, baseline.lead_days, baseline.reorder_point) == (
        4,
        2,
        12,
    )
    assert (baseline.action, baseline.order_dt, baseline.order_qty) == (
        "order_now",
        RUN_DATE,
        2 + 14 * 4,
    )
    assert (well_stocked.action, well_stocked.order_dt) == (
        "order_later",
        RUN_DATE + timedelta(10),
    )
    assert plan["slow supplier"].reorder_point == 28


def test_plan_holds_less_safety_stock_for_perishables(plan):
    non_perishable = plan["erratic"]
    perishable = plan["erratic and perishable"]
    assert (
        non_perishable.safety_stock
        > perishable.safety_stock
        > plan["plain"].safety_stock
    )
    assert non_perishable.order_qty > perishable.order_qty


def test_plan_reports_reason_for_zero_order_qty(plan):
    no_order_actions = {
        name: row.action for name, row in plan.items() if row.order_qty == 0
    }
    assert no_order_actions == {
        "overstocked": "covered",
        "unsold": "no_demand",
        "stale": "count_first",
        "retired": "retired",
    }


def test_plan_covers_all_store_products_and_uses_all_sales_and_orders(spark, tmp_path):
    stale_dates = date_range(HISTORY_DATES[0] - timedelta(90), 20)
    histories = {
        "plain": make_store_product_history(1),
        "never ordered": make_store_product_history(1, lead_days=0, product=2),
        "long uncounted": make_store_product_history(2, lead_days=0, days=stale_dates),
        "never counted": (make_store_product_history(3)[0], []),
        "sold a case": make_store_product_history(
            4, demand=[1] * 55 + [24], lead_days=0
        ),
        "postponed": make_store_product_history(5),
    }
    for i, snapshot in enumerate(histories["postponed"][1][28:40]):
        snapshot |= {
            "inventory_on_order_qty": 50,
            "next_delivery_dt": HISTORY_DATES[30 + i // 3 * 3],
        }
    warehouse_dir = write_warehouse(
        tmp_path,
        pos_sales=[sale for sales, _ in histories.values() for sale in sales],
        store_inventory=[
            snapshot for _, inventory in histories.values() for snapshot in inventory
        ],
        fiscal_calendar=make_calendar_rows(HISTORY_DATES),
    )
    rows = (
        queries.replenishment_plan(spark, warehouse_dir)
        .orderBy(*STORE_PRODUCT_KEY)
        .collect()
    )
    plan = dict(zip(histories, rows, strict=True))

    assert (
        plan["long uncounted"].action == plan["never counted"].action == "count_first"
    )
    assert plan["never ordered"].lead_days == 2
    assert plan["sold a case"].lead_days == (7 * 2 + 12) / 8
    total_weight = sum(0.5 ** (age / 28) for age in range(56))
    assert plan["sold a case"].daily_demand == pytest.approx(1 + 23 / total_weight)
    assert plan["postponed"].lead_days == 4.5
    assert plan["postponed"].safety_stock > plan["plain"].safety_stock == 0


def test_backtest_meets_steady_demand_and_loses_more_sales_with_late_arriving_data(
    spark, tmp_path
):
    rising_demand = [4] * 20 + [12] * 36
    histories = [
        make_store_product_history(1, on_hand=40),
        *(make_store_product_history(n, rising_demand, 40) for n in (2, 3)),
    ]
    for sale in histories[2][0][20:]:
        sale["loaded_at"] = datetime.combine(RUN_DATE, time(23))
    warehouse_dir = write_warehouse(
        tmp_path,
        pos_sales=[sale for sales, _ in histories for sale in sales],
        store_inventory=[
            snapshot for _, inventory in histories for snapshot in inventory
        ],
        fiscal_calendar=make_calendar_rows(HISTORY_DATES),
    )
    result_df = queries.replenishment_backtest(spark, warehouse_dir)
    steady, loaded_on_time, loaded_late = result_df.orderBy("store_key").collect()

    assert (steady.counted_days, steady.planned_out_days, steady.planned_orders) == (
        55,
        0,
        3,
    )
    assert (
        steady.planned_lost_qty == 0
        and steady.planned_mean_stock < steady.actual_mean_stock
    )
    assert loaded_on_time.planned_lost_qty < loaded_late.planned_lost_qty


def test_backtest_uses_store_lead_times_when_snapshots_always_arrive_late(
    spark, tmp_path
):
    histories = [
        make_store_product_history(1, lead_days=2),
        make_store_product_history(2, lead_days=9),
    ]
    inventory = [snapshot for _, snapshots in histories for snapshot in snapshots]
    for snapshot in inventory:
        snapshot["loaded_at"] = datetime.combine(
            snapshot["cal_dt"] + timedelta(1), time(6)
        )
    warehouse_dir = write_warehouse(
        tmp_path,
        pos_sales=[sale for sales, _ in histories for sale in sales],
        store_inventory=inventory,
        fiscal_calendar=make_calendar_rows(HISTORY_DATES),
    )
    short_lead, long_lead = (
        queries.replenishment_backtest(spark, warehouse_dir)
        .orderBy("store_key")
        .collect()
    )
    # The long-lead-time store has 10 units to cover 8 days of demand before its first order arrives.
    assert long_lead.planned_lost_qty >= 8 * 4 - 10 > short_lead.planned_lost_qty


def test_lead_times_use_only_snapshots_loaded_by_each_run_date(frame):
    rng, inventory = random.Random(5), []
    for day in rng.choices(HISTORY_DATES[:45], k=70):
        loaded_at = datetime.combine(
            day + timedelta(rng.choice([0, 0, 0, 1, 4, 9])), time(23)
        )
        on_order = rng.choice([0, 0, 0, 50, 50, None])
        inventory.append(
            stock(day, 1, inventory_on_order_qty=on_order, loaded_at=loaded_at)
        )
    versions_df = backtest._build_daily_versions(
        frame([], SALES_SCHEMA), frame(inventory, INVENTORY_SCHEMA)
    )
    deltas_pdf = backtest._compute_lead_time_deltas(versions_df).toPandas()
    assert (deltas_pdf.orders < 0).any()

    for run_date in HISTORY_DATES:
        on_order, order_date, lead_times = Counter(), None, []
        for snapshot in inventory:
            if (
                snapshot["loaded_at"].date() <= run_date
                and snapshot["inventory_on_order_qty"] is not None
            ):
                on_order[snapshot["cal_dt"]] += snapshot["inventory_on_order_qty"]
        for day, qty in sorted(on_order.items()):
            if order_date and not qty:
                lead_times.append((day - order_date).days)
            order_date = (order_date or day) if qty else None
        as_of_pdf = deltas_pdf.loc[
            deltas_pdf.cal_dt <= run_date, ["orders", "waited", "waited_squares"]
        ]
        assert list(as_of_pdf.sum()) == [
            len(lead_times),
            sum(lead_times),
            sum(days**2 for days in lead_times),
        ]


def test_backtest_scales_task_count_with_input_size_without_changing_results(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "1"})
    histories = [
        make_store_product_history(n % 3, lead_days=1 + n % 9, product=n)
        for n in range(120)
    ]
    warehouse_dir = write_warehouse(
        tmp_path,
        pos_sales=[sale for sales, _ in histories for sale in sales],
        store_inventory=[
            snapshot for _, inventory in histories for snapshot in inventory
        ],
        fiscal_calendar=make_calendar_rows(HISTORY_DATES),
    )
    expected = queries.replenishment_backtest(spark, warehouse_dir).toArrow()

    monkeypatch.setattr(
        backtest, "DAYS_PER_TASK", 3 * len(HISTORY_DATES), raising=False
    )
    result_df = queries.replenishment_backtest(spark, warehouse_dir)
    actual = result_df.withColumn("task", spark_partition_id()).toArrow()
    assert max(Counter(actual["task"].to_pylist()).values()) <= 12
    assert_same_rows(actual.drop_columns("task"), expected)


@pytest.mark.parametrize("delays", [[2], [1, 1, 2, 3], [1, 2, 2, 2, 7]], ids=str)
def test_incremental_lead_times_match_full_recompute_for_late_arriving_snapshots(
    frame, delays
):
    rng, inventory = random.Random(8), []
    for day in [*HISTORY_DATES[:45], *rng.choices(HISTORY_DATES[:45], k=15)]:
        loaded_at = datetime.combine(day + timedelta(rng.choice(delays)), time(23))
        on_order = rng.choice([0, 0, 50, 50, None])
        inventory.append(
            stock(day, 1, inventory_on_order_qty=on_order, loaded_at=loaded_at)
        )
    versions_df = backtest._build_daily_versions(
        frame([], SALES_SCHEMA), frame(inventory, INVENTORY_SCHEMA)
    )
    deltas_pdf = backtest._compute_lead_time_deltas(versions_df).toPandas()

    inventory_keyed_by_run = [
        snapshot | {"prod_key": run_index}
        for run_index, run_date in enumerate(HISTORY_DATES)
        for snapshot in inventory
        if snapshot["loaded_at"].date() <= run_date
    ]
    orders = delivery_delays(frame(inventory_keyed_by_run, INVENTORY_SCHEMA)).collect()
    for run_index, run_date in enumerate(HISTORY_DATES):
        delivered_orders = [
            order
            for order in orders
            if order.prod_key == run_index and order.arrived_dt
        ]
        lead_times = [
            (order.arrived_dt - order.ordered_dt).days for order in delivered_orders
        ]
        as_of_pdf = deltas_pdf.loc[
            deltas_pdf.cal_dt <= run_date, ["orders", "waited", "waited_squares"]
        ]
        assert list(as_of_pdf.sum()) == [
            len(lead_times),
            sum(lead_times),
            sum(days**2 for days in lead_times),
        ]
