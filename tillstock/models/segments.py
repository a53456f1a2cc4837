"""Cluster products by their day-of-week sales distribution."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, count, count_if, lit

from tillstock.operators.periods import inner_join_calendar
from tillstock.session import run_concurrently
from tillstock.sources.scratch import stage_and_count

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3)

_WEEKDAY_SHARE_COLUMNS = {f"share_{weekday}": weekday for weekday in range(1, 8)}


def product_demand_segments(
    sales: DataFrame, calendar: DataFrame, num_segments: int = 4, min_lines: int = 100
) -> DataFrame:
    """Return the weekday profile and k-means segment of each product with enough sales lines.

    Segments are numbered by their mean weekday of sale, earliest first.
    """
    valid_sales = sales.where("prod_key IS NOT NULL AND sales_qty > 0")
    weekday_shares = [
        (count_if(col("day_of_wk_num") == weekday) / count("*")).alias(name)
        for name, weekday in _WEEKDAY_SHARE_COLUMNS.items()
    ]
    profiles, product_count = stage_and_count(
        inner_join_calendar(valid_sales, calendar, "trans_dt", ["day_of_wk_num"])
        .groupBy("prod_key")
        .agg(count("*").alias("line_count"), *weekday_shares)
        .where(col("line_count") >= min_lines),
        "weekday_profiles",
    )
    if product_count < 2:
        return profiles.withColumn("segment", lit(1))

    features_df = VectorAssembler(
        inputCols=list(_WEEKDAY_SHARE_COLUMNS), outputCol="features"
    ).transform(profiles)
    fit_tasks = [
        partial(KMeans(k=num_segments, seed=seed, maxIter=50).fit, features_df)
        for seed in SEEDS
    ]
    best_model = min(
        run_concurrently(sales.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    mean_weekday = [centroid @ range(7) for centroid in best_model.clusterCenters()]
    ordered_clusters = sorted(range(len(mean_weekday)), key=mean_weekday.__getitem__)
    segment = array_position(lit(ordered_clusters), col("prediction")).cast("int")
    return best_model.transform(features_df).select(
        *profiles.columns, segment.alias("segment")
    )
