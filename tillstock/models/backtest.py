"""Backtest the replenishment plan with a daily inventory simulation per store-product.

Each night's targets are computed point-in-time, from the rows loaded into the warehouse by that
night's deadline. A late-arriving sale or recount revises its day, and the orders inferred from it,
from the night it arrived. Actual demand is then replayed against the simulated stock and orders.

The simulation makes three assumptions. On an actual stockout day, demand is at least the mean of
in-stock days. Stock spoils at the store-product's observed rate. An order's lead time equals that
of the latest actual order. Product status has no history, so all products are treated as active.

Stages over store-product history scale their task count with the data, at about ``DAYS_PER_TASK``
store-product days each, so memory per task does not grow with the size of the chain.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    first,
    greatest,
    lag,
    last,
    lead,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tillstock.functions.measures import (
    clip_lower,
    zero_if_null,
    divide_if_positive,
    total,
    cast_decimals_to_double,
)
from tillstock.landing.arrivals import DEADLINE
from tillstock.models import ordering
from tillstock.models.ordering import LEAD_TIME_SUMS, ReplenishmentPolicy
from tillstock.operators.joins import broadcast_if_small
from tillstock.operators.partitioning import get_shuffle_partitions, estimate_task_count
from tillstock.operators.periods import combine_date_time, inner_join_calendar
from tillstock.operators.shelf_days import (
    union_feeds,
    store_product_window,
    ordered_store_product_window,
)
from tillstock.schemas import STORE_PRODUCT_KEY, STORE_PRODUCT_DAY_KEY, STOCK_VALUES
from tillstock.sources.scratch import stage, stage_and_count
from tillstock.sources.warehouse import filter_through_date
from tillstock.stock.movements import delivery_delays

DAYS_PER_TASK = 250_000

_OUTCOMES = ("out_days", "waste_qty", "held_qty", "lost_qty", "orders")


def replenishment_backtest(
    sales: DataFrame,
    inventory: DataFrame,
    calendar: DataFrame,
    products: DataFrame,
    run_date: date,
    policy: ReplenishmentPolicy = ReplenishmentPolicy(),
) -> DataFrame:
    """Compare actual and planned stockout days, waste and mean stock per counted store-product.

    The simulation starts from the first stock count and its on-order quantity, and both sides
    are measured on the ``counted_days`` after that. ``planned_lost_qty`` is the unmet demand.
    """
    sales = inner_join_calendar(
        filter_through_date(sales, "trans_dt", run_date), calendar, "trans_dt", ()
    )
    inventory = inner_join_calendar(
        filter_through_date(inventory, "cal_dt", run_date), calendar, periods=()
    )
    versions = _build_daily_versions(sales.dropna(subset=STORE_PRODUCT_KEY), inventory)
    versions, count = stage_and_count(versions, "day_versions")
    orders = delivery_delays(_repartition_by_key(inventory, count)).dropna(
        subset="arrived_dt"
    )
    lead_time_deltas = stage(
        _compute_lead_time_deltas(_repartition_by_key(versions, count)),
        "wait_revisions",
    )
    targets = _compute_nightly_targets(
        versions, count, lead_time_deltas, products, run_date, policy
    )
    return _simulate_inventory(_build_simulation_days(versions, count, orders, targets))


def _repartition_by_key(
    df: DataFrame, days: int, key: Sequence[str] = STORE_PRODUCT_KEY, least: int = 1
) -> DataFrame:
    """Repartition by ``key`` for downstream per-key steps, sized for ``days`` store-product days."""
    return df.repartition(
        max(least, estimate_task_count(df.sparkSession, days, DAYS_PER_TASK)), *key
    )


def _known_dt() -> Column:
    """Return the first date, on or after ``cal_dt``, whose plan runs after the row was loaded."""
    loaded_dt = col("loaded_at").cast("date")
    loaded_by_deadline = col("loaded_at") <= combine_date_time(loaded_dt, DEADLINE)
    return greatest("cal_dt", date_sub(loaded_dt, loaded_by_deadline.cast("int")))


def _build_daily_versions(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Build a snapshot of each store-product day as of every ``known_dt`` with new rows for it."""
    sales_aggs = {"demand": total("sales_qty"), **ordering.priced_sales_aggregates()}
    feeds = cast_decimals_to_double(union_feeds(sales, inventory)).withColumn(
        "known_dt", _known_dt()
    )
    version_key = [*STORE_PRODUCT_DAY_KEY, "known_dt"]
    # A day has many sale lines but about one stock count, so only sales are pre-aggregated.
    sales_totals = (
        feeds.where("NOT is_stock")
        .groupBy(version_key)
        .agg(*(sales_aggs[n].alias(n) for n in sales_aggs))
    )
    stock_counts = feeds.where("is_stock").select(*version_key, *STOCK_VALUES)
    increments = (
        _repartition_by_key(
            sales_totals.unionByName(stock_counts, allowMissingColumns=True),
            feeds.count(),
        )
        .groupBy(version_key)
        .agg(*(F.max(name).alias(name) for name in (*STOCK_VALUES, *sales_aggs)))
    )
    as_of_window = store_product_window("cal_dt").orderBy("known_dt")
    as_of_cols = {name: F.max(name).over(as_of_window) for name in STOCK_VALUES}
    as_of_cols |= {name: F.sum(name).over(as_of_window) for name in sales_aggs}
    as_of_cols["is_final"] = lead("known_dt").over(as_of_window).isNull()
    return increments.withColumns(as_of_cols).withColumn(
        "demand", clip_lower("demand", 0)
    )


def _compute_lead_time_deltas(versions: DataFrame) -> DataFrame:
    """Compute nightly deltas to ``LEAD_TIME_SUMS`` as new rows add, move or merge orders.

    A day's count is in sequence (``in_turn``) if no later day was known before it. No order spans
    an in-sequence day with nothing on order, so each such day ends a segment (``stretch``), and
    orders are recomputed only in the segments a night's rows touch. In-sequence days with units on
    order add no arrival, so a typical order is computed only once, even if all counts for its
    store-product arrive late.
    """
    on_order = col("inventory_on_order_qty")
    day = col("cal_dt")
    night = col("night")
    counted_dt = col("counted_dt")
    open_dt = col("open_dt")
    segment_window = store_product_window("stretch")

    reverse_window = (
        store_product_window()
        .orderBy(day.desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    night_window = store_product_window("stretch", "night").orderBy(day)
    preceding_window = night_window.rowsBetween(Window.unboundedPreceding, -1)
    in_sequence = col("in_turn")
    may_revise = ~(in_sequence & open_dt.eqNullSafe(counted_dt))
    revision_dates = (
        collect_set(when(may_revise, dt)).over(segment_window)
        for dt in (counted_dt, open_dt)
    )
    is_open = open_dt.isNotNull() & (open_dt <= night)
    lead_time_sums = (
        versions.where(on_order.isNotNull())
        .groupBy(*STORE_PRODUCT_DAY_KEY)
        .agg(
            F.min("known_dt").alias("counted_dt"),
            F.min(when(on_order > 0, col("known_dt"))).alias("open_dt"),
        )
        .withColumn("in_turn", counted_dt == F.min(counted_dt).over(reverse_window))
        .withColumn(
            "stretch", count_if(in_sequence & open_dt.isNull()).over(reverse_window)
        )
        .withColumn(
            "nights",
            when(
                F.count(open_dt).over(segment_window) > 0, array_union(*revision_dates)
            ),
        )
        .withColumn("night", explode("nights"))
        .where(counted_dt <= night)
        .withColumn("order_no", count_if(~is_open).over(preceding_window))
        .groupBy(*STORE_PRODUCT_KEY, "stretch", "night", "order_no")
        .agg(
            F.min(when(is_open, day)).alias("ordered_dt"),
            F.min(when(~is_open, day)).alias("arrived_dt"),
        )
        .groupBy(*STORE_PRODUCT_KEY, "stretch", "night")
        .agg(*ordering.lead_time_aggregates())
    )
    revision_window = segment_window.orderBy("night")
    delta_cols = [
        (zero_if_null(n) - zero_if_null(lag(n).over(revision_window))).alias(n)
        for n in LEAD_TIME_SUMS
    ]
    deltas = lead_time_sums.select(
        *STORE_PRODUCT_KEY, night.alias("cal_dt"), *delta_cols
    )
    return deltas.where(greatest(*map(F.abs, LEAD_TIME_SUMS)) > 0)


def _compute_nightly_targets(
    versions: DataFrame,
    count: int,
    lead_time_deltas: DataFrame,
    products: DataFrame,
    run_date: date,
    policy: ReplenishmentPolicy,
) -> DataFrame:
    """Compute the plan's ``target`` for each store-product on every date with new data for it."""
    lead_time_deltas = lead_time_deltas.withColumnRenamed("cal_dt", "known_dt")
    updates = versions.unionByName(lead_time_deltas, allowMissingColumns=True)

    def running_totals(
        level: str, key: Sequence[str], *extra_cols: str
    ) -> list[Column]:
        """Build running totals over per-key, per-``known_dt`` sums, so windows see one row per date."""
        aliases = {
            **{name: name for name in extra_cols},
            **{n: f"{level}_{n}" for n in LEAD_TIME_SUMS},
        }
        running_window = Window.partitionBy(*key or [lit(level)]).orderBy("known_dt")
        return [
            F.sum(F.sum(name)).over(running_window).alias(alias)
            for name, alias in aliases.items()
        ]

    store_date_key = ["store_key", "known_dt"]
    store_totals = updates.groupBy(store_date_key).agg(
        *running_totals("store", ["store_key"])
    )
    chain_totals = updates.groupBy("known_dt").agg(*running_totals("chain", []))
    # The join would reshuffle an input with fewer partitions than the session's shuffle setting.
    by_store = _repartition_by_key(
        updates, count, store_date_key, least=get_shuffle_partitions(updates)
    )
    # The weighted terms are several times as wide as a daily row, so derive them after these shuffles.
    by_store_product = _repartition_by_key(
        by_store.join(store_totals, store_date_key), count
    )
    terms = ordering.weighted_sales_terms(policy, run_date)
    version_window = store_product_window("cal_dt").orderBy("known_dt")
    term_deltas = [
        (term - zero_if_null(lag(term).over(version_window))).alias(n)
        for n, term in terms.items()
    ]
    store_cols = [f"store_{name}" for name in LEAD_TIME_SUMS]
    sums = (
        by_store_product.select(
            *STORE_PRODUCT_KEY, "known_dt", *LEAD_TIME_SUMS, *store_cols, *term_deltas
        )
        .groupBy(*STORE_PRODUCT_KEY, "known_dt")
        .agg(
            *running_totals("shelf", STORE_PRODUCT_KEY[::-1], *terms),
            *(F.max(n).alias(n) for n in store_cols),
        )
        .join(broadcast(chain_totals), "known_dt")
        .join(
            broadcast_if_small(products.select("prod_key", "list_price")),
            "prod_key",
            "left",
        )
        .withColumns({"cal_dt": col("known_dt"), "status_name": lit("active")})
    )
    target = struct("daily_demand", "reorder_point", "cycle_days", "lead_days").alias(
        "target"
    )
    return ordering.with_targets(sums, policy).select(*STORE_PRODUCT_DAY_KEY, target)


def _build_simulation_days(
    versions: DataFrame, count: int, orders: DataFrame, targets: DataFrame
) -> DataFrame:
    """Combine each store-product day's final version, order lead time and nightly ``target``.

    All three are unique per store-product day, so one aggregation replaces two outer joins.
    """
    lead_time = datediff("arrived_dt", "ordered_dt").alias("waited")
    placed_orders = orders.select(
        *STORE_PRODUCT_KEY, col("ordered_dt").alias("cal_dt"), lead_time
    )
    combined = versions.where("is_final").select(
        *STORE_PRODUCT_DAY_KEY, *STOCK_VALUES, "demand"
    )
    for df in (placed_orders, targets):
        combined = combined.unionByName(df, allowMissingColumns=True)
    value_aggs = (
        first(name, True).alias(name)
        for name in combined.columns
        if name not in STORE_PRODUCT_DAY_KEY
    )
    return (
        _repartition_by_key(combined, count)
        .groupBy("prod_key", "store_key", "cal_dt")
        .agg(*value_aggs)
    )


def _simulate_inventory(days: DataFrame) -> DataFrame:
    """Simulate each store-product by folding over an array of its days, at most one per date."""
    full_window = store_product_window()
    running_window = ordered_store_product_window()
    on_hand = col("inventory_on_hand_qty")
    stockout_flag = col("out_of_stock_flg")
    waste_qty = clip_lower("waste_qty", 0)
    held_qty = clip_lower(on_hand, 0)
    demand = zero_if_null("demand")
    mean_in_stock_demand = avg(when(stockout_flag == 0, demand)).over(full_window)
    spoilage_rate = divide_if_positive(
        F.sum(waste_qty).over(full_window),
        F.sum(held_qty + waste_qty).over(full_window),
    )
    counted_dt = when(on_hand.isNotNull(), col("cal_dt"))
    target = last("target", ignorenulls=True).over(running_window)
    lead_time = coalesce(
        last("waited", ignorenulls=True).over(running_window), F.round(target.lead_days)
    )
    daily_inputs = {
        "is_counted": on_hand.isNotNull(),
        "wanted": when(
            stockout_flag == 1, greatest(demand, mean_in_stock_demand)
        ).otherwise(demand),
        "spoiling": zero_if_null(spoilage_rate),
        "due_dt": date_add("cal_dt", clip_lower(lead_time, 1).cast("int")),
        "target": target,
    }
    date_bounds = {
        "first_dt": F.min(counted_dt).over(full_window),
        "last_dt": F.max(counted_dt).over(full_window),
    }
    is_first = col("cal_dt") == col("first_dt")
    is_measured = col("is_counted") & ~is_first
    initial_state = _state(
        held_qty,
        _build_order_array(clip_lower("inventory_on_order_qty", 0), col("due_dt")),
    )
    later_days = collect_list(when(~is_first, struct("cal_dt", *daily_inputs)))
    results = (
        days.withColumns(daily_inputs | date_bounds)
        .where(col("cal_dt").between(col("first_dt"), col("last_dt")))
        .groupBy(*STORE_PRODUCT_KEY, *date_bounds)
        .agg(
            count_if(is_measured).alias("counted_days"),
            count_if(is_measured & (stockout_flag == 1)).alias("actual_out_days"),
            total(waste_qty, is_measured).alias("actual_waste_qty"),
            avg(when(is_measured, held_qty)).alias("actual_mean_stock"),
            aggregate(
                sort_array(later_days),
                first(when(is_first, initial_state), True),
                _simulate_day,
            ).alias("planned"),
        )
    )
    return results.select(
        *STORE_PRODUCT_KEY,
        *date_bounds,
        "counted_days",
        "actual_out_days",
        col("planned.out_days").cast("bigint").alias("planned_out_days"),
        "actual_waste_qty",
        col("planned.waste_qty").alias("planned_waste_qty"),
        "actual_mean_stock",
        divide_if_positive("planned.held_qty", "counted_days").alias(
            "planned_mean_stock"
        ),
        col("planned.lost_qty").alias("planned_lost_qty"),
        col("planned.orders").cast("bigint").alias("planned_orders"),
    )


def _build_order_array(qty: Column, due_dt: Column) -> Column:
    """Return a single-order array, or an empty array unless ``qty`` is positive."""
    order = struct(qty.alias("qty"), due_dt.alias("due_dt"))
    return array_compact(array(when(qty > 0, order)))


def _state(on_hand: Column, open_orders: Column, **outcomes: Column) -> Column:
    totals = (outcomes.get(name, lit(0.0)).alias(name) for name in _OUTCOMES)
    return struct(on_hand.alias("on_hand"), open_orders.alias("open_orders"), *totals)


def _simulate_day(shelf: Column, day: Column) -> Column:
    """Advance the state one day: receive due orders, sell, deduct spoilage and reorder if needed."""

    def sum_order_qty(orders: Column) -> Column:
        return aggregate(orders, lit(0.0), lambda acc, order: acc + order.qty)

    open_orders = F.filter(shelf.open_orders, lambda order: order.due_dt > day.cal_dt)
    due_orders = F.filter(shelf.open_orders, lambda order: order.due_dt <= day.cal_dt)
    opening_stock = struct(
        (shelf.on_hand + sum_order_qty(due_orders)).alias("offered"),
        sum_order_qty(open_orders).alias("on_order"),
    )

    def compute_closing_state(stock: Column) -> Column:
        unsold_qty = clip_lower(stock.offered - day.wanted, 0)
        closing_qty = unsold_qty * (1 - day.spoiling)
        demand = day.target.daily_demand
        surplus = closing_qty + stock.on_order - day.target.reorder_point
        should_reorder = (demand > 0) & (ordering.days_to_order(surplus, demand) == 0)
        order_qty = when(
            should_reorder,
            ordering.units_to_order(surplus, demand, day.target.cycle_days),
        )
        daily_outcomes = {
            "out_days": day.is_counted & (closing_qty <= 0),
            "waste_qty": when(day.is_counted, unsold_qty - closing_qty),
            "held_qty": when(day.is_counted, closing_qty),
            "lost_qty": clip_lower(day.wanted - stock.offered, 0),
            "orders": order_qty > 0,
        }
        outcomes = {
            name: shelf[name] + zero_if_null(daily_outcomes[name].cast("double"))
            for name in _OUTCOMES
        }
        return _state(
            closing_qty,
            concat(open_orders, _build_order_array(order_qty, day.due_dt)),
            **outcomes,
        )

    # Transform a single-element array so the opening stock is evaluated once, not per reference.
    return transform(array(opening_stock), compute_closing_state)[0]
