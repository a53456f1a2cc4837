"""Tests that batch jobs give the same result after interruptions, reruns or out-of-order input."""

import json
import shutil
from datetime import date, datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import (
    assert_matches_reference_sql,
    assert_same_rows,
    row_multiset,
    connect_duckdb,
)
from tests.tables import (
    make_calendar_rows,
    date_range,
    make_sale,
    stock,
    write_warehouse,
)
from tillstock.defaults import LOAD_CUTOFFS, RUN_DATE
from tillstock.plans import published, queries
from tillstock.plans.catch_up import catch_up
from tillstock.plans.incremental import IncrementalFact
from tillstock.plans.merges import CurrentInventory, ProductDimension
from tillstock.plans.nightly import MissingFilesError, NightlyRun
from tillstock.plans.publish import backfill, create_outputs, publish_as_known
from tillstock.plans.unload import unload
from tillstock.quality.checks import (
    screen_inventory,
    screen_sales,
    write_clean_and_quarantine,
)
from tillstock.sources.dated import DimensionOutput, FactOutput, stamp
from tillstock.sources.stored_table import StoredTable
from tillstock.sources.warehouse import Warehouse, iter_load_batches


def stop(*_, **__):
    raise InterruptedError


@pytest.fixture
def night(hostile, tmp_path):
    dirs = str(tmp_path / "landing"), str(tmp_path / "published")
    return NightlyRun(hostile, *dirs, RUN_DATE, table_prefix=f"{tmp_path.name}_")


def test_nightly_run_resumes_from_incomplete_output(
    spark, night, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DimensionOutput, "write", stop)
        night.run()
    fact_files = set(tmp_path.glob("published/fact/*/*.parquet"))
    assert fact_files and not spark.catalog.tableExists(night.tables["fact"])

    night.run()
    assert set(tmp_path.glob("published/fact/*/*.parquet")) == fact_files
    summary_df = published.summarize_run(spark, night.tables, stamp(RUN_DATE))
    assert_matches_reference_sql(summary_df, "nightly_run", night.warehouse.folder)


def test_nightly_run_publishes_nothing_when_a_file_is_incomplete(night, tmp_path):
    night.run(stop_after="unload")
    (tmp_path / "landing/product_20210201.csv/_SUCCESS").unlink()
    with pytest.raises(MissingFilesError, match="product_20210201.csv"):
        night.run()

    notice = json.loads((tmp_path / "published/notices/20210201.json").read_text())
    assert notice == {"check_dt": "2021-02-01", "missing_files": "product_20210201.csv"}
    assert not any(output.runs() for output in night.outputs.values())
    night.run(stop_after="unload")
    assert (tmp_path / "landing/product_20210201.csv/_SUCCESS").exists()


def test_latest_complete_run_skips_runs_with_missing_outputs(spark, hostile, tmp_path):
    outputs = create_outputs(
        spark, str(tmp_path / "fact"), str(tmp_path / "dimensions")
    )
    del outputs["fact"]
    backfill(hostile, outputs, [date(2020, 12, 31)])
    backfill(hostile, {"store": outputs["store"]}, [RUN_DATE])
    assert published.get_latest_complete_run(outputs) == "20201231"


def test_catch_up_reprocesses_only_incomplete_runs(spark, hostile, tmp_path):
    output = FactOutput(spark, str(tmp_path))
    run_dates = catch_up(
        hostile.landing_lines, hostile.calendar, output, nights_per_pass=2
    )
    assert run_dates == ["20201117", "20201118", "20201120"]

    (tmp_path / "date=20201118/_SUCCESS").unlink()
    assert catch_up(hostile.landing_lines, hostile.calendar, output) == ["20201118"]
    assert catch_up(hostile.landing_lines, hostile.calendar, output) == []
    fact_df = output.read(*run_dates)
    reordered_df = fact_df.select("run_date", *fact_df.columns[:-1])
    assert_matches_reference_sql(
        reordered_df, "weekly_fact_from_landing", hostile.folder
    )


def test_incremental_fact_matches_full_rebuild_after_interruptions_and_reruns(
    spark, hostile, tmp_path, monkeypatch
):
    def load_until(cutoff):
        fact = IncrementalFact(spark, str(tmp_path), hostile.calendar)
        fact.load_until(hostile.sales, hostile.inventory, cutoff)
        return fact

    first_cutoff, second_cutoff = LOAD_CUTOFFS
    load_until(first_cutoff)
    load_until(first_cutoff)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "upsert", stop)
        load_until(second_cutoff)
    fact_df = load_until(datetime.max).read()
    assert_matches_reference_sql(
        fact_df.drop("last_batch"), "weekly_fact", hostile.folder
    )


def test_inventory_merge_is_idempotent_and_order_independent(spark, hostile, tmp_path):
    first, second, third = iter_load_batches(hostile.inventory, LOAD_CUTOFFS)
    for batch_df in (third, first, second, first):
        CurrentInventory(spark, str(tmp_path)).merge(batch_df)
    inventory_df = CurrentInventory(spark, str(tmp_path)).read()
    assert_matches_reference_sql(inventory_df, "inventory_upsert", hostile.folder)


def test_product_snapshot_merge_is_idempotent_and_order_independent(
    spark, hostile, tmp_path
):
    for month in (12, 1, 11, 12):
        snapshots_df = hostile.product_snapshots.where(F.month("snapshot_dt") == month)
        ProductDimension(spark, str(tmp_path)).merge(snapshots_df)
    dimension_df = ProductDimension(spark, str(tmp_path)).read()
    assert_matches_reference_sql(dimension_df, "product_dim_merge", hostile.folder)


@pytest.mark.parametrize(
    ("feed", "screen"), [("sales", screen_sales), ("inventory", screen_inventory)]
)
def test_clean_and_quarantined_rows_reconcile_with_input_after_rerun(
    spark, hostile, tmp_path, feed, screen
):
    input_df = getattr(hostile, feed)
    clean_path = str(tmp_path / "verdict=clean")
    screened_df = screen(input_df, hostile.calendar, hostile.stores, hostile.products)
    for _ in range(2):
        rejected_df = write_clean_and_quarantine(screened_df, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(clean_path).unionByName(rejected_df).drop("reasons"),
        input_df,
    )
    assert write_clean_and_quarantine(
        screened_df.where("reasons = ''"), str(tmp_path)
    ).isEmpty()


def test_diff_runs_is_symmetric_and_raises_for_unpublished_run(
    spark, hostile, tmp_path
):
    output = FactOutput(spark, str(tmp_path))
    publish_as_known(hostile, output, date(2020, 12, 31))
    publish_as_known(hostile, output, RUN_DATE, screened=True)
    forward_df = published.diff_runs(output, "20201231", "20210201")
    reverse_df = published.diff_runs(output, "20210201", "20201231")
    swapped_df = reverse_df.replace(
        {"added": "removed", "removed": "added"}, subset="change_kind"
    )
    shared_cols = forward_df.columns[:6]
    assert row_multiset(
        forward_df, *shared_cols, "old_total_sales_amt"
    ) == row_multiset(swapped_df, *shared_cols, "new_total_sales_amt")
    assert set(row_multiset(forward_df, "change_kind")) == {
        ("added",),
        ("changed",),
        ("removed",),
    }
    with pytest.raises(FileNotFoundError, match="20210101"):
        published.diff_runs(output, "20210101", "20210201")


def test_as_coded_run_compresses_landing_files(spark, tmp_path, monkeypatch):
    days = date_range(date(2021, 1, 4), 21)
    day_product_pairs = [(day, product) for day in days for product in range(50)]
    warehouse_dir = write_warehouse(
        tmp_path / "tables",
        pos_sales=[
            make_sale(day, day.day % 4, n + 0.25, prod_key=n)
            for day, n in day_product_pairs
        ],
        store_inventory=[stock(day, n % 5, prod_key=n) for day, n in day_product_pairs],
        fiscal_calendar=make_calendar_rows(days),
        stores=[{"store_key": 1, "store_name": 'The "Corner",\r\nNorth'}],
    )
    monkeypatch.setattr(queries, "scratch_folder", lambda *_: str(tmp_path / "run"))
    assert_matches_reference_sql(
        queries.weekly_fact_as_coded(spark, warehouse_dir),
        "weekly_fact_as_coded",
        warehouse_dir,
    )
    store_output = DimensionOutput(spark, str(tmp_path / "run/dimensions"), "store")
    assert row_multiset(store_output.read(stamp(RUN_DATE)), "store_name") == {
        ('The "Corner",\r\nNorth',): 1
    }
    assert {
        part_file.suffix for part_file in (tmp_path / "run/dimensions").rglob("part-*")
    } == {".csv"}

    def get_size_bytes(subdir):
        return sum(
            part_file.stat().st_size
            for part_file in (tmp_path / subdir).rglob("part-*")
        )

    unload(
        Warehouse(spark, warehouse_dir),
        str(tmp_path / "plain"),
        RUN_DATE,
        all_dates=True,
    )
    assert 0 < get_size_bytes("run/landing") < get_size_bytes("plain") / 3
