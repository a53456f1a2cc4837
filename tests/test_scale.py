"""Test the query plan properties needed to run on a cluster and handle heavily skewed keys."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from tests.comparison import assert_matches_reference_sql, row_multiset
from tests.shuffles import count_shuffle_records
from tests.tables import make_calendar_rows, date_range
from tillstock.catalog import discover_queries
from tillstock.fact import flags, metrics, pairs
from tillstock.fact.weekly import aggregate_sales_by_quantity, weekly_fact
from tillstock.operators import joins
from tillstock.operators.partitioning import ensure_min_parallelism
from tillstock.plans.merges import CurrentInventory
from tillstock.products.baskets import compute_product_pair_affinity
from tillstock.quality.checks import write_clean_and_quarantine
from tillstock.schemas import CALENDAR_SCHEMA, INVENTORY_SCHEMA, SALES_SCHEMA
from tillstock.sources.scratch import stage
from tillstock.sources.warehouse import Warehouse
from tillstock.streaming.lines import LowStockAlerts, SalesDedup
from tillstock.streaming.weekly import WeeklyFact, WeeklySales

MONDAY = date(2021, 1, 4)
HOT_KEY_ROWS = 100_000


@pytest.fixture
def plan_of(configure, capsys):
    """Capture a DataFrame's physical plan as text (the final AQE plan if it has been collected)."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return capture_plan


@pytest.fixture(scope="module")
def hot_feeds(spark, frame):
    """Single-day feeds with distinct quantities, where product 0 has a third of each feed's rows."""

    def make_feed(schema, **values):
        prod_key = when(col("id") < HOT_KEY_ROWS, 0).otherwise(col("id") % 999 + 1)
        values |= {"store_key": 1, "prod_key": prod_key}
        columns = (
            lit(values.get(name)).cast(dtype).alias(name)
            for name, dtype in schema.items()
        )
        return stage(
            spark.range(3 * HOT_KEY_ROWS).repartition(24).select(*columns), "hot_feed"
        )

    return (
        make_feed(SALES_SCHEMA, trans_dt=MONDAY, sales_qty=col("id"), sales_amt=1),
        make_feed(
            INVENTORY_SCHEMA,
            cal_dt=MONDAY,
            inventory_on_hand_qty=col("id") - 1,
            out_of_stock_flg=1,
        ),
        frame(make_calendar_rows(date_range(MONDAY, 7)), CALENDAR_SCHEMA),
    )


@pytest.fixture(scope="module")
def daily_feeds(spark):
    """Build sales and inventory feeds with one row per product and day, ordered by product."""

    def make_feeds(num_products, num_days):
        day = date_add(lit(MONDAY), (col("id") % num_days).cast("int"))
        values = {
            "prod_key": col("id") / num_days,
            "trans_dt": day,
            "cal_dt": day,
            "loaded_at": day,
        }
        values |= {"trans_id": col("id"), "store_key": 1, "sales_qty": 2}
        values |= {"inventory_on_hand_qty": 1}
        df = spark.range(num_products * num_days, numPartitions=2)
        return {
            feed: df.select(
                *(
                    lit(values.get(name)).cast(dtype).alias(name)
                    for name, dtype in schema.items()
                )
            )
            for feed, schema in {
                "sales": SALES_SCHEMA,
                "inventory": INVENTORY_SCHEMA,
            }.items()
        }

    return make_feeds


@pytest.fixture(scope="module")
def long_calendar(frame):
    return broadcast(
        frame(make_calendar_rows(date_range(MONDAY, 140)), CALENDAR_SCHEMA)
    )


def test_weekly_fact_scans_each_feed_once_and_prunes_columns(
    spark, sample_dir, plan_of
):
    warehouse = Warehouse(spark, sample_dir)
    plan = plan_of(
        weekly_fact(warehouse.sales, warehouse.inventory, warehouse.calendar)
    )
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert (
        read_schemas.count("sales_qty")
        == read_schemas.count("inventory_on_hand_qty")
        == 1
    )
    assert not re.search("trans_id|discount|waste_qty|loaded_at", read_schemas)
    assert not re.search("SortAggregate|NestedLoop|Cartesian|Python", plan)
    assert plan.count("SortMergeJoin") == 1


@pytest.mark.parametrize("name", ["reorder_alerts", "dead_stock"])
def test_date_filters_are_pushed_down(spark, sample_dir, plan_of, name):
    plan = plan_of(discover_queries()[name](spark, sample_dir))
    assert "LessThanOrEqual(trans_dt,2021-02-01)" in plan
    assert "LessThanOrEqual(cal_dt,2021-02-01)" in plan


def test_skew_join_splits_hot_key_not_reduced_by_aggregation(
    hot_feeds, configure, plan_of
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.minPartitionNum": "24",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    sales, inventory, calendar = hot_feeds
    broadcast_calendar = broadcast(calendar)
    for result in (
        weekly_fact(sales, inventory, broadcast_calendar),
        metrics.end_of_week_stock(inventory, broadcast_calendar),
    ):
        result.toArrow()
        assert re.search(r"Join\(skew=true\).*prod_key", plan_of(result))


def test_duplicate_sales_lines_are_aggregated_before_inventory_join(hot_feeds):
    sales, _, _ = hot_feeds
    duplicates = sales.where("prod_key = 0").withColumn(
        "sales_qty", col("sales_qty") % 2
    )
    aggregated = aggregate_sales_by_quantity(duplicates, ["trans_dt"])
    assert row_multiset(aggregated, "line_qty", "priced_lines") == {
        (0, HOT_KEY_ROWS / 2): 1,
        (1, HOT_KEY_ROWS / 2): 1,
    }


def test_sums_ten_billion_same_day_pairs_without_materializing_them(hot_feeds):
    out_of_stock = flags.no_stock_impact(*hot_feeds).where("prod_key = 0")
    assert row_multiset(out_of_stock, "no_stock_impact") == {(HOT_KEY_ROWS**2,): 1}

    low_stock = pairs.potential_low_stock_impact(*hot_feeds).where(
        "prod_key = 0 AND low_stock_flg = 1"
    )
    expected = sum(
        (1 - on_hand) * (HOT_KEY_ROWS - 1 - on_hand)
        for on_hand in range(-1, HOT_KEY_ROWS - 1)
    )
    assert low_stock.first().potential_low_stock_impact == pytest.approx(
        expected, rel=1e-12
    )


def test_hot_key_comparison_is_distributed_across_tasks(
    daily_feeds, hot_feeds, long_calendar, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    multi_week_df = pairs.compare_sales_to_stock(
        *daily_feeds(1, 140).values(), long_calendar
    )
    assert multi_week_df.select(spark_partition_id()).distinct().count() > 4

    single_day_df = pairs.compare_sales_to_stock(*hot_feeds).where("prod_key = 0")
    assert (
        single_day_df.count() < pairs.BAND_UNITS + 3 * HOT_KEY_ROWS / pairs.BAND_UNITS
    )


@pytest.mark.parametrize("name", ["potential_low_stock_impact", "weekly_fact_as_coded"])
def test_quantity_band_width_does_not_affect_results(
    spark, hostile_dir, monkeypatch, name
):
    monkeypatch.setattr(pairs, "BAND_UNITS", 2)
    assert_matches_reference_sql(
        discover_queries()[name](spark, hostile_dir), name, hostile_dir
    )


def test_only_closing_stock_candidates_are_shuffled(
    spark, daily_feeds, long_calendar, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    inventory = daily_feeds(100, 140)["inventory"]
    closing_stock = metrics.end_of_week_stock(inventory, long_calendar)
    assert count_shuffle_records(spark, closing_stock.toArrow) < 0.6 * inventory.count()


@pytest.mark.parametrize(
    "job", [WeeklyFact, WeeklySales, LowStockAlerts, SalesDedup, CurrentInventory]
)
def test_single_key_batch_shuffle_does_not_grow_with_table_size(
    spark, daily_feeds, long_calendar, configure, tmp_path, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def ingest_batch(table, feeds, batch_id):
        if job is CurrentInventory:
            return table.merge(feeds["inventory"])
        return table.store(
            table.changes(*(feeds[name] for name in table.feeds)), batch_id
        )

    def measure_batch_shuffle(num_products):
        calendar_args = [long_calendar] if job in (WeeklyFact, WeeklySales) else []
        table = job(spark, str(tmp_path / str(num_products)), *calendar_args)
        ingest_batch(table, daily_feeds(num_products, 7), 0)
        return count_shuffle_records(
            spark, lambda: ingest_batch(table, daily_feeds(1, 1), 1)
        )

    assert 0 < measure_batch_shuffle(2000) <= measure_batch_shuffle(2)


def test_input_is_read_once_for_clean_and_quarantine_outputs(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    validated_df = spark.range(10).selectExpr(
        "id", "if(id < 3, 'store', '') AS reasons"
    )
    write_clean_and_quarantine(
        validated_df.mapInArrow(count_rows, validated_df.schema), str(tmp_path)
    )
    assert rows_read.value == 10


def test_pair_affinity_avoids_pair_explosion_on_large_basket(spark):
    large_basket = spark.range(HOT_KEY_ROWS).selectExpr(
        "0L AS trans_id", "id AS prod_key"
    )
    small_baskets = spark.range(8).selectExpr(
        "1 + id DIV 2 AS trans_id", "id % 2 AS prod_key"
    )
    sales = large_basket.unionByName(small_baskets).withColumn("sales_qty", lit(1))
    result = compute_product_pair_affinity(sales, min_receipts=5)
    assert row_multiset(result, "prod_a", "prod_b", "pair_receipts") == {(0, 1, 5): 1}


def test_lookup_is_broadcast_only_within_size_threshold(
    spark, configure, monkeypatch, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 240)
    for num_rows in (10, 11):
        joined = spark.range(99).join(
            joins.broadcast_if_small(spark.range(num_rows)), "id"
        )
        assert ("Broadcast" in plan_of(joined)) == (num_rows == 10)
    wide_row_df = spark.range(1).withColumn("text", repeat(lit("x"), 999))
    joined = spark.range(99).join(joins.broadcast_if_small(wide_row_df, 1), "id")
    assert "Broadcast" not in plan_of(joined)


def test_scan_with_enough_partitions_is_not_shuffled(spark, plan_of):
    df = spark.range(0, 999, numPartitions=spark.sparkContext.defaultParallelism)
    assert "Exchange" not in plan_of(ensure_min_parallelism(df))
