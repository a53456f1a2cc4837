"""Plan the next order date and quantity per store-product, using the ``models.ordering`` policy."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, isnotnull, lit, max_by, when

from tillstock.functions.measures import clip_lower
from tillstock.models import ordering
from tillstock.models.demand import compute_daily_demand
from tillstock.models.ordering import LEAD_TIME_SUMS, ReplenishmentPolicy
from tillstock.operators.periods import inner_join_calendar
from tillstock.schemas import STORE_PRODUCT_KEY
from tillstock.sources.scratch import stage
from tillstock.sources.warehouse import filter_through_date
from tillstock.stock.availability import FRESH_DAYS
from tillstock.stock.movements import delivery_delays


def replenishment_plan(
    sales: DataFrame,
    inventory: DataFrame,
    calendar: DataFrame,
    products: DataFrame,
    run_date: date,
    policy: ReplenishmentPolicy = ReplenishmentPolicy(),
) -> DataFrame:
    """Return an action and supporting metrics for each store-product with inventory or sales rows.

    Uses all history through the run date, weighted by recency. ``action`` is ``order_now``,
    ``order_later``, or the reason for not ordering: ``covered`` through the horizon, ``no_demand``,
    ``retired``, or ``count_first`` if the latest stock count is stale or missing.
    """
    inventory_to_date = filter_through_date(inventory, "cal_dt", run_date)
    weighted_sales = _aggregate_weighted_sales(
        filter_through_date(sales, "trans_dt", run_date),
        inventory_to_date,
        run_date,
        policy,
    )
    store_products = _with_lead_time_sums(
        weighted_sales, inner_join_calendar(inventory_to_date, calendar, periods=())
    ).join(products.select("prod_key", "list_price", "status_name"), "prod_key", "left")
    needs_order = col("action").isin("order_now", "order_later")
    order_dt = date_add(
        lit(run_date), when(needs_order, col("days_to_order")).cast("int")
    )
    return _plan_next_orders(
        ordering.with_targets(store_products, policy), run_date, policy
    ).select(
        *STORE_PRODUCT_KEY,
        "action",
        order_dt.alias("order_dt"),
        when(needs_order, col("units_needed")).otherwise(0.0).alias("order_qty"),
        date_add(order_dt, F.round("lead_days").cast("int")).alias("expected_dt"),
        "stock_dt",
        "stock_position",
        "daily_demand",
        "lead_days",
        "daily_waste_rate",
        "service_level",
        "safety_stock",
        "reorder_point",
    )


def _aggregate_weighted_sales(
    sales: DataFrame, inventory: DataFrame, run_date: date, policy: ReplenishmentPolicy
) -> DataFrame:
    stock_count_dt = when(isnotnull("inventory_on_hand_qty"), col("cal_dt"))
    terms = ordering.weighted_sales_terms(policy, run_date)
    return (
        compute_daily_demand(sales, inventory, **ordering.priced_sales_aggregates())
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(
            F.max(stock_count_dt).alias("stock_dt"),
            clip_lower(max_by("inventory_on_hand_qty", stock_count_dt), 0).alias(
                "on_hand"
            ),
            clip_lower(max_by("inventory_on_order_qty", stock_count_dt), 0).alias(
                "on_order"
            ),
            *(F.sum(term).alias(name) for name, term in terms.items()),
        )
    )


def _with_lead_time_sums(store_products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add the ``LEAD_TIME_SUMS`` columns at store-product, store and chain level."""
    store_product_sums = stage(
        delivery_delays(inventory)
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(*ordering.lead_time_aggregates()),
        "waits",
    )
    store_sums = store_product_sums.groupBy("store_key").agg(
        *(F.sum(n).alias(f"store_{n}") for n in LEAD_TIME_SUMS)
    )
    chain_sums = store_product_sums.agg(
        *(F.sum(name).alias(f"chain_{name}") for name in LEAD_TIME_SUMS)
    ).first()
    return (
        store_products.join(
            store_product_sums.toDF(
                *STORE_PRODUCT_KEY, *(f"shelf_{n}" for n in LEAD_TIME_SUMS)
            ),
            list(STORE_PRODUCT_KEY),
            "left",
        )
        .join(store_sums, "store_key", "left")
        .withColumns(
            {
                name: lit(value).cast("double")
                for name, value in chain_sums.asDict().items()
            }
        )
    )


def _plan_next_orders(
    targets: DataFrame, run_date: date, policy: ReplenishmentPolicy
) -> DataFrame:
    """Project when stock reaches the reorder point, and order up to one cycle's demand above it."""
    demand = col("daily_demand")
    days_to_order = col("days_to_order")
    days_since_count = datediff(lit(run_date), "stock_dt")
    stock_position = clip_lower(col("on_hand") - demand * days_since_count, 0) + col(
        "on_order"
    )
    surplus = col("stock_position") - col("reorder_point")
    action = (
        when(col("status_name") == "retired", "retired")
        .when(
            days_since_count.isNull() | (days_since_count >= FRESH_DAYS), "count_first"
        )
        .when(demand == 0, "no_demand")
        .when(days_to_order == 0, "order_now")
        .when(days_to_order <= policy.horizon_days, "order_later")
        .otherwise("covered")
    )
    return (
        targets.withColumn(
            "stock_position", when(days_since_count.isNotNull(), stock_position)
        )
        .withColumn("days_to_order", ordering.days_to_order(surplus, demand))
        .withColumn(
            "units_needed", ordering.units_to_order(surplus, demand, col("cycle_days"))
        )
        .withColumn("action", action)
    )
