"""Tests for every CLI command, run in the shared test Spark session."""

import os
import shutil
from datetime import datetime, timezone
from pathlib import Path

import pytest

from tests.comparison import assert_matches_reference_sql, row_multiset
from tillstock.cli import main
from tillstock.landing.folder import get_nightly_paths
from tillstock.plans.incremental import IncrementalFact
from tillstock.plans.merges import CurrentInventory, ProductDimension

pytestmark = pytest.mark.usefixtures("spark")


def run(*words, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return main([*words, *flags])


def list_visible_names(directory):
    return sorted(path.name for path in directory.glob("[!._]*"))


@pytest.fixture(scope="module")
def landing(spark, hostile_dir, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    assert (
        run("unload", warehouse=hostile_dir, landing=landing_dir, run_date="2020-11-30")
        == 0
    )
    return landing_dir


def test_list_prints_query_descriptions(capsys):
    assert run("list") == 0
    assert "weekly_sales: Quantity, amount" in capsys.readouterr().out


def test_build_fact_keeps_keys_as_strings_and_compares_measures_numerically(
    spark, tmp_path
):
    # Synthetic input files; one amount is deliberately malformed.
    csv_contents = {
        "calendar": "CAL_DT,YR_NUM,WK_NUM,NOTE\n2021-01-04,2021,01,first",
        "inventory": "CAL_DT,STORE_KEY,PROD_KEY,INVENTORY_ON_HAND_QTY,INVENTORY_ON_ORDER_QTY,"
        "OUT_OF_STOCK_FLG\n2021-01-04,01,A1,9,0,0.0",
        "product": "PROD_KEY\nA1",
        "sales": "SHIP_COST,SALES_COST,SALES_AMT,SALES_QTY,TRANS_DT,STORE_KEY,PROD_KEY\n"
        "1,2,30,10,2021-1-4,01,A1\n1,2,n/a,10,2021-1-4,1,A1",
        "store": "STORE_KEY\n01\n1",
    }
    for name, text in csv_contents.items():
        (tmp_path / f"{name}.csv").write_text(text)
    paths = {name: tmp_path / f"{name}.csv" for name in csv_contents}
    dirs = {
        "fact_folder": tmp_path / "fact",
        "dimension_folder": tmp_path / "dimensions",
    }
    assert (
        run("build-fact", layout="as-coded", run_date="2021-01-05", **paths, **dirs)
        == 0
    )

    fact_df = spark.read.parquet(str(tmp_path / "fact/date=20210105"))
    assert row_multiset(
        fact_df, "wk_num", "store_key", "total_sales_amt", "potential_low_stock_impact"
    ) == {
        ("01", "01", 30, 21): 1,
        ("01", "1", None, None): 1,
    }
    (calendar_file,) = tmp_path.glob("dimensions/calendar/date=20210105/*.csv")
    assert calendar_file.read_text().strip() == csv_contents["calendar"]


def test_audit_and_catch_up_process_unloaded_files(
    spark, hostile_dir, landing, tmp_path
):
    assert [f"{landing}/{name}" for name in list_visible_names(landing)] == list(
        get_nightly_paths(landing, "20201130").values()
    )
    assert (
        run("audit-landing", landing=landing, quarantine=tmp_path / "quarantine") == 0
    )
    assert (
        run("catch-up", landing=landing, warehouse=hostile_dir, fact_folder=tmp_path)
        == 0
    )
    assert list_visible_names(tmp_path) == ["date=20201130", "quarantine"]
    (audit_path,) = tmp_path.glob("quarantine/*/pieces")
    assert set(
        row_multiset(spark.read.parquet(str(audit_path)), "file_name", "sound")
    ) == {
        ("sales_20201130.csv", True),
        ("inventory_20201130.csv", True),
    }


def test_delivered_files_are_checked_published_and_registered(
    spark, landing, tmp_path, capsys
):
    options = {
        "landing": landing,
        "output": tmp_path,
        "layout": "as-coded",
        "table_prefix": "sent_",
    }
    assert run("run-delivered", run_date="2020-12-01", **options) == 1
    assert "store_20201201.csv" in capsys.readouterr().err
    assert list_visible_names(tmp_path) == ["journal", "notices"]

    assert (
        run("run-delivered", run_date="2020-11-30", stop_after="fact", **options) == 0
    )
    fact_files = set(tmp_path.glob("fact_as_coded/date=20201130/*.parquet"))
    assert run("run-delivered", run_date="2020-11-30", **options) == 0
    assert fact_files == set(tmp_path.glob("fact*/*/*.parquet"))
    assert "low_stock_flg" in spark.table("sent_fact_as_coded").columns
    assert set(row_multiset(spark.table("sent_calendar"), "date")) == {(20201130,)}


def test_check_arrivals_fails_for_date_with_no_files(spark, tmp_path, capsys):
    arrival_ts = datetime(2021, 1, 4, 2, tzinfo=timezone.utc).timestamp()
    (tmp_path / "landing").mkdir()
    for path in get_nightly_paths(tmp_path / "landing", "20210104").values():
        Path(path).touch()
        os.utime(path, (arrival_ts, arrival_ts))
    dirs = {"landing": tmp_path / "landing", "outbox": tmp_path / "outbox"}

    assert run("check-arrivals", run_date="2021-01-04", **dirs) == 0
    assert run("check-arrivals", run_date="2021-01-05", **dirs) == 1
    assert "sales_20210105.csv" in capsys.readouterr().err
    _, second_check_dir = sorted(dirs["outbox"].iterdir())
    for subdir, check_date in (("runs", "2021-01-04"), ("notices", "2021-01-05")):
        assert row_multiset(
            spark.read.json(str(second_check_dir / subdir)), "check_dt"
        ) == {(check_date,): 1}


def test_facts_are_published_from_tables_and_backfilled(spark, hostile, tmp_path):
    tables = {
        "sales": "pos_sales",
        "inventory": "store_inventory",
        "calendar": "fiscal_calendar",
    }
    paths = {name: hostile.path(table) for name, table in tables.items()}
    dirs = {
        "fact_folder": tmp_path / "fact",
        "dimension_folder": tmp_path / "dimensions",
    }
    assert (
        run(
            "publish-fact",
            fact_folder=tmp_path / "fact",
            run_date="2021-01-05",
            **paths,
        )
        == 0
    )
    backfill_options = {"run_dates": "2020-12-01", "table_prefix": "backfilled_"}
    assert run("backfill", warehouse=hostile.folder, **backfill_options, **dirs) == 0
    assert set(row_multiset(spark.table("backfilled_fact"), "date")) == {
        (20201201,),
        (20210105,),
    }

    compare_options = {"fact_folder": tmp_path / "fact", "old": "2020-12-01"}
    assert (
        run(
            "compare-runs",
            new="2021-01-05",
            output=tmp_path / "changes",
            **compare_options,
        )
        == 0
    )
    assert ("added",) in row_multiset(
        spark.read.parquet(str(tmp_path / "changes")), "change_kind"
    )
    assert run("compare-runs", new="2021-01-06", **compare_options) == 1


def test_nightly_respects_stop_after(hostile_dir, tmp_path):
    dirs = {
        "warehouse": hostile_dir,
        "landing": tmp_path / "landing",
        "output": tmp_path,
    }
    assert run("nightly", stop_after="unload", **dirs) == 0
    assert list_visible_names(tmp_path) == ["journal", "landing"]


def test_stored_tables_are_refreshed_and_compacted(spark, hostile, tmp_path, capsys):
    fact_dir, inventory_dir, products_dir = (
        str(tmp_path / name) for name in ("fact", "counts", "products")
    )
    run(
        "refresh-fact",
        warehouse=hostile.folder,
        folder=fact_dir,
        loaded_before="2030-01-01",
    )
    run(
        "merge-inventory",
        delivery=hostile.path("store_inventory"),
        folder=inventory_dir,
        buckets=3,
    )
    run(
        "merge-products",
        delivery=hostile.path("product_snapshots"),
        folder=products_dir,
    )
    assert run("compact", folder=fact_dir, max_file_rows=100) == 0
    assert run("list-superseded", folder=fact_dir) == 0
    assert f"{fact_dir}/ledger/data/" in capsys.readouterr().out

    stored_dfs = {
        "weekly_fact": IncrementalFact(spark, fact_dir, hostile.calendar)
        .read()
        .drop("last_batch"),
        "inventory_upsert": CurrentInventory(spark, inventory_dir).read(),
        "product_dim_merge": ProductDimension(spark, products_dir).read(),
    }
    for name, df in stored_dfs.items():
        assert_matches_reference_sql(df, name, hostile.folder)


@pytest.mark.parametrize("command", ["screen-sales", "screen-inventory"])
def test_screening_writes_clean_and_quarantine_partitions(
    hostile_dir, tmp_path, command
):
    assert run(command, warehouse=hostile_dir, folder=tmp_path) == 0
    assert list_visible_names(tmp_path) == ["verdict=clean", "verdict=quarantine"]
