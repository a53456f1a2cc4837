"""A reorder-point policy with inputs derived from sums over each store-product's history.

The inputs are the mean and variance of daily demand and lead time, and the daily spoilage rate
of on-hand stock. A unit's holding cost is interest plus waste; its shortage cost is lost margin.
The trade-off between them sets the service level, and the trade-off between holding and ordering
costs sets the order size (economic order quantity).

All inputs are ratios of sums, so the same expressions serve both the plan, which uses totals
through its run date, and the backtest, which uses daily running totals.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    datediff,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    when,
)

from tillstock.functions.measures import (
    clip_lower,
    clip_upper,
    zero_if_null,
    divide_if_positive,
    total,
)
from tillstock.stock.availability import DEFAULT_LEAD_TIME_DAYS

# A store-product's lead times are shrunk toward the store average, weighted as this many orders.
PRIOR_ORDERS = 3
# The service level with zero safety stock.
EVEN_ODDS = 0.5

LEAD_TIME_SUMS = ("orders", "waited", "waited_squares")

# Round weighted means so floating-point error cannot push an order up by a whole unit.
_DECIMAL_PLACES = 9


@dataclass(frozen=True)
class ReplenishmentPolicy:
    """Settings that cannot be estimated from data. A day's weight halves every ``half_life_days``."""

    half_life_days: float = 28.0
    horizon_days: int = 28
    longest_cycle_days: int = 14
    order_cost: float = 1.0
    yearly_holding_rate: float = 0.25
    highest_service_level: float = 0.99
    # Fallback unit cost as a fraction of list price, used when no sale records a cost.
    assumed_cost_share: float = 0.7


def priced_sales_aggregates() -> dict[str, Column]:
    """Return unit, revenue and cost aggregates over sale lines where all three are positive."""
    is_priced = (
        (col("sales_qty") > 0) & (col("sales_amt") > 0) & (col("sales_cost") > 0)
    )
    source_cols = {
        "priced_units": "sales_qty",
        "revenue": "sales_amt",
        "cost": "sales_cost",
    }
    return {
        name: total(source, where=is_priced) for name, source in source_cols.items()
    }


def weighted_sales_terms(
    policy: ReplenishmentPolicy, end_date: date
) -> dict[str, Column]:
    """Return time-decayed terms for daily rows that have ``demand`` and ``priced_sales_aggregates``."""
    demand = col("demand")
    is_stocked = col("out_of_stock_flg") == 0
    moments = {"days": lit(1.0), "units": demand, "squares": demand**2}
    terms = {
        **{f"all_{name}": term for name, term in moments.items()},
        **{f"stocked_{name}": when(is_stocked, term) for name, term in moments.items()},
        **{name: col(name) for name in priced_sales_aggregates()},
        "wasted": clip_lower("waste_qty", 0),
        "held": clip_lower("inventory_on_hand_qty", 0),
    }
    decay_weight = F.pow(0.5, datediff(lit(end_date), "cal_dt") / policy.half_life_days)
    return {name: decay_weight * zero_if_null(term) for name, term in terms.items()}


def lead_time_aggregates() -> list[Column]:
    """Return the ``LEAD_TIME_SUMS`` aggregates over delivered orders, however late they arrived."""
    lead_time = datediff("arrived_dt", "ordered_dt")
    sums = count(lead_time), F.sum(lead_time), F.sum(lead_time**2)
    return [value.alias(name) for name, value in zip(LEAD_TIME_SUMS, sums)]


def with_targets(df: DataFrame, policy: ReplenishmentPolicy) -> DataFrame:
    """Add the policy's inputs and the resulting ``cycle_days`` and ``reorder_point``.

    ``df`` must have the sums of ``weighted_sales_terms``, the ``LEAD_TIME_SUMS`` prefixed with each
    of ``shelf_``, ``store_`` and ``chain_``, and the product's ``list_price`` and ``status_name``.
    """
    estimates = df.withColumns(_sales_estimates() | _lead_time_estimates())
    return _with_reorder_point(_with_service_level(estimates, policy))


def days_to_order(surplus: Column, demand: Column) -> Column:
    """Return the whole days of demand covered by the stock above the reorder point."""
    return clip_lower(floor(divide_if_positive(surplus, demand)), 0)


def units_to_order(surplus: Column, demand: Column, cycle_days: Column) -> Column:
    """Return the units needed on the order date to reach the reorder point plus one cycle's demand."""
    return ceil(demand * (cycle_days + days_to_order(surplus, demand)) - surplus).cast(
        "double"
    )


def _sales_estimates() -> dict[str, Column]:
    """Estimate demand and waste. Stockouts censor demand, so in-stock estimates are used if higher."""

    def mean_and_variance(prefix: str) -> tuple[Column, Column]:
        mean, mean_square = (
            divide_if_positive(f"{prefix}_{n}", f"{prefix}_days")
            for n in ("units", "squares")
        )
        return F.round(mean, _DECIMAL_PLACES), F.round(
            mean_square - mean**2, _DECIMAL_PLACES
        )

    means, variances = zip(mean_and_variance("all"), mean_and_variance("stocked"))
    return {
        "daily_demand": greatest(*means, lit(0.0)),
        "demand_variance": greatest(*variances, lit(0.0)),
        "daily_waste_rate": zero_if_null(
            divide_if_positive("wasted", col("held") + col("wasted"))
        ),
    }


def _lead_time_estimates() -> dict[str, Column]:
    """Estimate lead time mean and variance. Without orders, fall back to the store, then the chain."""

    def smooth_moment(moment: str, default: int) -> Column:
        priors = (
            divide_if_positive(f"{level}_{moment}", f"{level}_orders")
            for level in ("store", "chain")
        )
        sum_with_prior = zero_if_null(f"shelf_{moment}") + PRIOR_ORDERS * coalesce(
            *priors, lit(default)
        )
        return sum_with_prior / (zero_if_null("shelf_orders") + PRIOR_ORDERS)

    mean = smooth_moment("waited", DEFAULT_LEAD_TIME_DAYS)
    variance = smooth_moment("waited_squares", DEFAULT_LEAD_TIME_DAYS**2) - mean**2
    return {"lead_days": mean, "lead_variance": clip_lower(variance, 0)}


def _with_service_level(df: DataFrame, policy: ReplenishmentPolicy) -> DataFrame:
    """Add the order cycle length and the service level (probability of no stockout per cycle)."""
    price = zero_if_null(
        coalesce(divide_if_positive("revenue", "priced_units"), "list_price")
    )
    cost = coalesce(
        divide_if_positive("cost", "priced_units"), policy.assumed_cost_share * price
    )
    margin = clip_lower(price - cost, 0)
    daily_holding_cost = cost * (
        policy.yearly_holding_rate / 365 + col("daily_waste_rate")
    )
    demand_holding_cost = daily_holding_cost * col("daily_demand")
    eoq_cycle_days = sqrt(
        divide_if_positive(lit(2 * policy.order_cost), demand_holding_cost)
    )
    critical_ratio = divide_if_positive(
        margin, margin + daily_holding_cost * col("cycle_days")
    )
    is_phasing_out = col("status_name") == "phasing out"
    max_service_level = when(is_phasing_out, EVEN_ODDS).otherwise(
        policy.highest_service_level
    )
    cycle_days = clip_lower(clip_upper(eoq_cycle_days, policy.longest_cycle_days), 1)
    service_level = least(clip_lower(critical_ratio, EVEN_ODDS), max_service_level)
    return df.withColumn("cycle_days", cycle_days).withColumn(
        "service_level", service_level
    )


def _with_reorder_point(df: DataFrame) -> DataFrame:
    service_level = col("service_level")
    demand = col("daily_demand")
    # Tukey's approximation of the normal quantile, accurate to about 0.01 in this range.
    z_score = 4.91 * (service_level**0.14 - (1 - service_level) ** 0.14)
    # Stock is reviewed daily, so it must cover the lead time plus a one-day review period.
    protection_days = col("lead_days") + 1
    variance = protection_days * col("demand_variance") + demand**2 * col(
        "lead_variance"
    )
    safety_stock = z_score * sqrt(variance)
    return df.withColumns(
        {
            "safety_stock": safety_stock,
            "reorder_point": demand * protection_days + safety_stock,
        }
    )
