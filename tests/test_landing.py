"""Test landing folder ingestion. All file contents are synthetic, and some are deliberately malformed."""

import os
from collections import Counter
from datetime import datetime
from zoneinfo import ZoneInfo

from tests.comparison import row_multiset
from tillstock.landing import arrivals, audit
from tillstock.landing.folder import (
    NIGHTLY_TABLES,
    list_feed_files,
    file_name,
    list_objects,
    read_lines,
)
from tillstock.landing.records import load_records


def read_landing_lines(spark, landing_dir):
    return read_lines(spark, landing_dir, list_feed_files(spark, landing_dir))


def test_outbox_has_runs_for_ready_batches_and_notices_for_incomplete_batches(
    spark, tmp_path
):
    tz = ZoneInfo("America/Toronto")
    landing_dir = tmp_path / "landing"
    outbox_dir = tmp_path / "outbox"
    landing_dir.mkdir()
    for day in (1, 2):
        for table in NIGHTLY_TABLES:
            is_late = (day, table) == (2, "sales")
            arrival_ts = datetime(
                2021, 1, day, 3, 0, int(is_late), tzinfo=tz
            ).timestamp()
            path = landing_dir / file_name(table, f"2021010{day}")
            path.touch()
            os.utime(path, (arrival_ts, arrival_ts))
    (landing_dir / "store_20210103.csv").mkdir()

    status_df = arrivals.arrival_status(list_objects(spark, str(landing_dir), tz))
    arrivals.write_outbox(status_df, str(landing_dir), str(outbox_dir))

    (run,) = spark.read.json(str(outbox_dir / "runs")).collect()
    assert run.paths.asDict() == {
        name: f"{landing_dir}/{name}_20210101.csv" for name in NIGHTLY_TABLES
    }
    notices_df = spark.read.json(str(outbox_dir / "notices"))
    assert row_multiset(notices_df) == {("2021-01-02", "sales_20210102.csv"): 1}


def test_line_numbers_are_consecutive_across_file_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    lines = ["sales_qty", *(str(i) if i % 50 else "" for i in range(900))]
    (tmp_path / "sales_20210101.csv").write_text("\n".join(lines))
    (tmp_path / "store_20210101.csv").write_text("store_key\n1")
    lines_df = read_landing_lines(spark, str(tmp_path))
    assert row_multiset(lines_df, "line_no", "line_text") == Counter(
        enumerate(lines, start=1)
    )


def test_skips_directory_without_success_marker(spark, tmp_path):
    (tmp_path / "sales_20210101.csv").mkdir()
    (tmp_path / "sales_20210101.csv/part-0").write_text("sales_qty\n1")
    assert read_landing_lines(spark, str(tmp_path)).isEmpty()


def test_part_files_use_own_header_and_malformed_lines_are_quarantined(spark, tmp_path):
    feed_dir = tmp_path / "sales_20210101.csv"
    feed_dir.mkdir()
    (feed_dir / "_SUCCESS").touch()
    (feed_dir / "part-0").write_text("store_key,sales_qty\n01,2\n\nA1\n")
    (feed_dir / "part-1").write_text(
        '"SALES_QTY",Store_Key\n" 3 ",1,surplus\nfew,\\N\n'
    )
    lines_df = read_landing_lines(spark, str(tmp_path))

    records = row_multiset(load_records(lines_df, "sales"), "store_key", "sales_qty")
    assert records == Counter([("01", 2), ("A1", None), ("1", 3), (None, None)])
    audit.quarantine_malformed_lines(
        audit.classify_lines(lines_df), str(tmp_path / "quarantine")
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert row_multiset(
        quarantined_df, "file_name", "line_no", "line_text", "shape"
    ) == Counter(
        [
            (feed_dir.name, 4, "A1", "short"),
            (feed_dir.name, 2, '" 3 ",1,surplus', "long"),
        ]
    )


def test_audit_values_counts_blank_keys(spark, tmp_path):
    (tmp_path / "sales_20210101.csv").write_text(
        "store_key,sales_qty\n01,few\n,2\n\\N,\n"
    )
    counts = row_multiset(
        audit.audit_values(read_landing_lines(spark, str(tmp_path))).drop("file_name")
    )
    assert {
        ("store_key", 1, 2, 0),
        ("sales_qty", 1, 1, 1),
        ("prod_key", 0, 3, 0),
    } <= set(counts)
