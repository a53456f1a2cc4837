"""Reports over the published outputs, the only data available to dashboards."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, struct, when

from tillstock.functions.measures import exact_sum
from tillstock.schemas import FACT_KEY, WEEK_KEY
from tillstock.sources.dated import DatedOutput

REPORTED_MEASURES = (
    "total_sales_amt",
    "total_weekly_cost",
    "inventory_on_hand_qty",
    "potential_low_stock_impact",
    "no_stock_impact",
)
# Maximum absolute difference at which a metric is considered unchanged between two runs.
TOLERANCE = 1e-6


def compute_totals_by_run(fact_table: DataFrame) -> DataFrame:
    """Return the row count, sales quantity and sales amount for each stored run and week."""
    return fact_table.groupBy(col("date").alias("run_date"), *WEEK_KEY).agg(
        count("*").alias("fact_rows"),
        exact_sum("total_sales_qty").alias("total_sales_qty"),
        exact_sum("total_sales_amt").alias("total_sales_amt"),
    )


def summarize_run(
    spark: SparkSession,
    tables: Mapping[str, str],
    run: str,
    measures: Sequence[str] = ("total_sales_amt",),
) -> DataFrame:
    """Count a run's rows in each registered table, and sum ``measures`` for the fact tables."""
    run_date = lit(int(run))
    null_double = lit(None).cast("double")

    def summarize_output(output_name: str) -> DataFrame:
        is_fact = output_name.startswith("fact")
        run_df = spark.table(tables[output_name]).where(col("date") == run_date)
        return run_df.select(
            lit(output_name).alias("output_name"),
            run_date.alias("run_date"),
            count("*").alias("row_count"),
            *(
                (exact_sum(name) if is_fact else null_double).alias(name)
                for name in measures
            ),
        )

    return reduce(DataFrame.unionByName, map(summarize_output, tables))


def diff_runs(output: DatedOutput, old_run: str, new_run: str) -> DataFrame:
    """Return the keys added, changed or removed between two runs of the one-row fact table.

    ``changed_columns`` lists the metrics that differ for a changed key. Key matching is null-safe.
    Raises an error if either run was never published.
    """
    old_df, new_df = (output.read(run).drop("run_date") for run in (old_run, new_run))
    metrics = [name for name in new_df.columns if name not in FACT_KEY]
    before, after = col("old"), col("new")

    def pack_into_structs(fact: DataFrame, side: str) -> DataFrame:
        return fact.select(struct(*FACT_KEY).alias("key"), struct(*metrics).alias(side))

    def get_name_if_changed(name: str) -> Column:
        exceeds_tolerance = F.abs(before[name] - after[name]) > TOLERANCE
        return when(
            exceeds_tolerance | (before[name].isNull() != after[name].isNull()), name
        )

    change_kind = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_columns = when(
        change_kind == "changed", concat_ws(",", *map(get_name_if_changed, metrics))
    ).otherwise("")
    comparison_columns = [
        col(side)[name].alias(f"{side}_{name}")
        for name in ("total_sales_amt", "inventory_on_hand_qty")
        for side in ("old", "new")
    ]
    return (
        pack_into_structs(old_df, "old")
        .join(pack_into_structs(new_df, "new"), "key", "full")
        .select(
            "key.*",
            change_kind.alias("change_kind"),
            changed_columns.alias("changed_columns"),
            *comparison_columns,
        )
        .where("change_kind != 'changed' OR changed_columns != ''")
    )


def get_latest_complete_run(outputs: Mapping[str, DatedOutput]) -> str:
    """Return the latest run present in every output, skipping runs that are still being written."""
    if complete_runs := set.intersection(
        *(set(output.runs()) for output in outputs.values())
    ):
        return max(complete_runs)
    raise FileNotFoundError(f"No run has published all of: {', '.join(outputs)}")


def build_region_category_report(outputs: Mapping[str, DatedOutput]) -> DataFrame:
    """Sum the latest complete run's weekly sales, cost and stock impact by region and category."""
    run = get_latest_complete_run(outputs)
    fact = outputs["fact"].read(run)

    def read_lookup(dimension: str, join_key: str, attribute: str) -> DataFrame:
        typed_key = col(join_key).try_cast(fact.schema[join_key].dataType)
        return outputs[dimension].read(run).select(typed_key.alias(join_key), attribute)

    return (
        fact.join(read_lookup("store", "store_key", "region_name"), "store_key", "left")
        .join(read_lookup("product", "prod_key", "category_name"), "prod_key", "left")
        .groupBy(*WEEK_KEY, "region_name", "category_name")
        .agg(
            count("*").alias("fact_rows"),
            *(exact_sum(name).alias(name) for name in REPORTED_MEASURES),
            F.sum("no_stock_instances").alias("no_stock_instances"),
        )
    )
