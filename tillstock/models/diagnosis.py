"""Detect mismanaged stores and report the findings behind each flag.

Raw rates mostly reflect product mix: perishables produce waste and durable goods do not. Each
metric is therefore first compared with a baseline from the same products in other stores. The
residual is then compared with stores of the same type, using the median and median absolute
deviation so that outlier stores do not skew the benchmark.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    greatest,
    lit,
    ln,
    log1p,
    map_from_arrays,
    printf,
    sort_array,
    sqrt,
    struct,
    trim,
    when,
)

from tillstock.functions.measures import (
    as_double,
    clip_lower,
    divide_if_positive,
    sum_counts,
    total,
)
from tillstock.functions.parsing import ascii_lower
from tillstock.operators.periods import inner_join_calendar
from tillstock.operators.shelf_days import join_daily_sales_and_stock
from tillstock.schemas import STORE_PRODUCT_KEY
from tillstock.sources.scratch import stage
from tillstock.stock.movements import delivery_delays, with_residual


class DiagnosticMetric(NamedTuple):
    """The message template and minimum reportable excess for a rate where higher is worse."""

    wording: str
    least_excess: float


DIAGNOSTIC_METRICS = {
    "stockout": DiagnosticMetric("sold out on %.1f%% of stock days", 0.25),
    "waste": DiagnosticMetric("threw away %.1f%% of its units", 0.25),
    "shrinkage": DiagnosticMetric("lost stock on %.1f%% of days", 0.25),
    "late_delivery": DiagnosticMetric("got %.1f%% of deliveries late", 0.25),
    "off_promo_discount": DiagnosticMetric(
        "discounted %.1f%% of lines outside promotions", 0.25
    ),
    "goods_cost": DiagnosticMetric("spent %.1f%% of revenue on goods", 0.02),
}

# A store with fewer stock days is still scored, but flagged as ``thin_evidence``.
SUFFICIENT_STOCK_DAYS = 200
# A store type's median is shrunk toward the chain median, which is weighted as this many peers.
PRIOR_PEERS = 8
# Scores are robust z-scores, and severity combines all of a store's scores.
# A store is flagged for a finding together with high severity, or for a single critical score.
MIN_FINDING_SCORE = 2
HIGH_SEVERITY = 3
CRITICAL_SCORE = 5
_MAD_TO_STDDEV = 1.4826


def mismanaged_store_diagnosis(
    sales: DataFrame,
    inventory: DataFrame,
    calendar: DataFrame,
    stores: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return actual rates, expected rates and findings for each store with any sale or stock row.

    A rate that cannot be computed from the store's feeds is null, and the store is scored on the rest.
    """
    metrics = _compute_store_product_metrics(
        inner_join_calendar(
            sales.dropna(subset=STORE_PRODUCT_KEY), calendar, "trans_dt", ()
        ),
        inner_join_calendar(inventory, calendar, periods=()),
    )
    categories = products.select("prod_key", "category_name")
    metrics = stage(metrics.join(categories, "prod_key", "left"), "symptoms")
    active_stores = (
        metrics.groupBy("store_key")
        .agg(F.sum("stock_days").alias("stock_days"))
        .join(stores, "store_key", "left")
        .select("store_key", "store_name", "store_type", "stock_days")
        .withColumn("thin_evidence", col("stock_days") < SUFFICIENT_STOCK_DAYS)
    )
    rates = _compare_to_product_baseline(metrics).join(stores, "store_key", "left")
    classified = active_stores.join(
        _classify_stores(_score_against_peers(rates)), "store_key", "left"
    )
    return classified.fillna({"is_mismanaged": False, "findings": ""})


def _metric_struct(metric_name: str, numerator: Column, denominator: Column) -> Column:
    fields = as_double(numerator).alias("cases"), as_double(denominator).alias(
        "chances"
    )
    return struct(*fields).alias(metric_name)


def _compute_store_product_metrics(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute each metric's numerator (``cases``) and denominator (``chances``) per store-product."""
    is_priced = (col("sales_amt") > 0) & (col("sales_cost") > 0)
    daily = join_daily_sales_and_stock(
        sales,
        inventory,
        sold=total("sales_qty"),
        discounted=count_if((col("sales_qty") > 0) & (col("discount") > 0)),
        revenue=total("sales_amt", where=is_priced),
        cost=total("sales_cost", where=is_priced),
    )
    stockout_flag = col("out_of_stock_flg")
    residual = col("residual")
    days_late = col("days_late")
    waste_qty = clip_lower("waste_qty", 0)
    is_counted = col("has_stock")
    is_off_promo = col("promotion_flg") == 0
    metrics = (
        with_residual(daily)
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(
            count_if(is_counted).alias("stock_days"),
            _metric_struct(
                "stockout", count_if(stockout_flag == 1), count(stockout_flag)
            ),
            _metric_struct(
                "waste",
                total(waste_qty),
                total(waste_qty + clip_lower("sold", 0), is_counted),
            ),
            _metric_struct("shrinkage", count_if(residual < 0), count(residual)),
            _metric_struct(
                "off_promo_discount",
                sum_counts("discounted", is_off_promo),
                sum_counts("line_count", is_off_promo),
            ),
            _metric_struct("goods_cost", total("cost"), total("revenue")),
        )
    )
    delivery_metrics = (
        delivery_delays(inventory)
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(_metric_struct("late_delivery", count_if(days_late > 0), count(days_late)))
    )
    return metrics.join(delivery_metrics, list(STORE_PRODUCT_KEY), "left")


def _compare_to_product_baseline(metrics: DataFrame) -> DataFrame:
    """Return observed cases per store and metric, and those expected from its products in other stores.

    One category-average store-product is added to each baseline to smooth products few stores carry.
    """
    unpivoted = (
        metrics.withColumn(
            "category", coalesce(ascii_lower(trim("category_name")), lit(""))
        )
        .unpivot(
            [*STORE_PRODUCT_KEY, "category"],
            list(DIAGNOSTIC_METRICS),
            "symptom",
            "record",
        )
        .select("*", "record.*")
        .where("chances > 0")
    )
    category_averages = unpivoted.groupBy("category", "symptom").agg(
        avg("cases").alias("average_cases"), avg("chances").alias("average_chances")
    )

    def leave_one_out_total(name: str) -> Column:
        product_total = F.sum(name).over(Window.partitionBy("prod_key", "symptom"))
        return product_total - col(name) + col(f"average_{name}")

    expected = col("chances") * divide_if_positive(
        leave_one_out_total("cases"), leave_one_out_total("chances")
    )
    return (
        unpivoted.join(category_averages, ["category", "symptom"])
        .withColumn("expected", expected)
        .groupBy("store_key", "symptom")
        .agg(*(F.sum(name).alias(name) for name in ("cases", "expected", "chances")))
    )


def _get_metric_field(field: str) -> Column:
    """Look up ``field`` on the ``DiagnosticMetric`` named by the row's ``symptom`` column."""
    values = [getattr(metric, field) for metric in DIAGNOSTIC_METRICS.values()]
    return map_from_arrays(lit(list(DIAGNOSTIC_METRICS)), lit(values))[col("symptom")]


def _score_against_peers(rates: DataFrame) -> DataFrame:
    """Add a robust z-score of the log observed-to-expected ratio. Windows see one row per store."""
    chain_window = Window.partitionBy("symptom")
    peer_window = Window.partitionBy("symptom", "store_type")
    observed = col("cases")
    expected = col("expected")
    exposure = col("chances")
    median = F.median("level")
    peer_count = clip_lower(count("store_type").over(peer_window) - 1, 0)
    peer_weight = peer_count / (peer_count + PRIOR_PEERS)
    benchmark = peer_weight * median.over(peer_window) + (
        1 - peer_weight
    ) * median.over(chain_window)
    excess = col("level") - col("usual")
    robust_stddev = _MAD_TO_STDDEV * F.median(F.abs(excess)).over(chain_window)
    # The floors keep a small excess from scoring high when variance is low or cases are few.
    stddev_floors = (
        log1p(_get_metric_field("least_excess")) / MIN_FINDING_SCORE,
        (expected + 1) ** -0.5,
    )
    return (
        rates.withColumn("level", ln((observed + 1) / (expected + 1)))
        .withColumn("usual", benchmark)
        .withColumns(
            {
                "actual_pct": 100 * observed / exposure,
                "expected_pct": 100 * expected * exp("usual") / exposure,
                "score": excess / greatest(robust_stddev, *stddev_floors),
            }
        )
    )


def _classify_stores(scores: DataFrame) -> DataFrame:
    score = col("score")
    is_finding = score >= MIN_FINDING_SCORE
    template = concat(_get_metric_field("wording"), lit(" (similar stores: %.1f%%)"))
    finding = struct(
        score, printf(template, "actual_pct", "expected_pct").alias("sentence")
    )
    sorted_findings = sort_array(collect_list(when(is_finding, finding)), asc=False)
    severity = F.sum(score) / sqrt(count("*"))
    is_corroborated = bool_or(is_finding) & (severity >= HIGH_SEVERITY)
    rate_cols = [
        F.max(when(col("symptom") == name, col(rate))).alias(f"{name}_{rate}")
        for name in DIAGNOSTIC_METRICS
        for rate in ("actual_pct", "expected_pct")
    ]
    return scores.groupBy("store_key").agg(
        (is_corroborated | (F.max(score) >= CRITICAL_SCORE)).alias("is_mismanaged"),
        severity.alias("severity"),
        array_join(sorted_findings["sentence"], "; ").alias("findings"),
        *rate_cols,
    )
