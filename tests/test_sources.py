"""Test file and table I/O: round trips, rerun isolation and atomic writes."""

import os
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit, raise_error

from tests.comparison import assert_same_rows, row_multiset
from tests.hostile import EDGE_CASE_STRINGS
from tillstock.functions.parsing import parse_as
from tillstock.schemas import MEASURE_TYPE, SALES_SCHEMA
from tillstock.sources import stored_table
from tillstock.sources.csv_files import as_written, read_csv, parse_columns, write_csv
from tillstock.sources.dated import DimensionOutput, FactOutput
from tillstock.sources.filesystem import Location
from tillstock.sources.scratch import scratch_folder
from tillstock.sources.stored_table import StoredTable

JOB_FAILURES = (PySparkException, Py4JJavaError)


def failing(rows):
    return rows.withColumn("value", raise_error("failed on purpose").cast("int"))


@pytest.fixture
def pairs(frame):
    schema = {"key": "int", "value": "int"}
    return lambda *rows: frame([dict(zip(schema, row)) for row in rows], schema)


def test_free_text_round_trips_through_dimension_output(frame, spark, tmp_path):
    texts = [
        *EDGE_CASE_STRINGS,
        '"',
        '""',
        '\\"',
        "#1",
        "\r",
        "\n",
        " ",
        "\t",
        "🛒",
        "x," * 40_000,
    ]
    columns = ["first.name", "key", "Last `name`"]
    text_df = frame([{"text": text} for text in texts], {"text": "string"})
    df = text_df.select("text", lit(1), "text").toDF(*columns)
    output = DimensionOutput(spark, str(tmp_path), "store")
    output.write(df, "20210201")

    published_df = output.read("20210201")
    assert published_df.columns == [*columns, "run_date"]
    assert sorted(map(tuple, published_df.collect()), key=repr) == sorted(
        [(text or None, "1", text or None, 20210201) for text in texts], key=repr
    )


@pytest.mark.parametrize("parse", [as_written, parse_as])
def test_columns_are_resolved_by_name_ignoring_order_and_case(
    spark, hostile, tmp_path, parse
):
    reordered_df = hostile.sales.select(
        *(col(name).alias(name.upper()) for name in sorted(SALES_SCHEMA))
    )
    write_csv(reordered_df, str(tmp_path / "sales"))
    assert_same_rows(
        parse_columns(read_csv(spark, str(tmp_path / "sales")), SALES_SCHEMA, parse),
        hostile.sales,
    )


def test_reads_external_csv_with_crlf_and_malformed_values(spark, tmp_path):
    # Synthetic file with deliberately malformed rows.
    path = tmp_path / "stock.csv"
    path.write_bytes(b"QTY,Cal_Dt\r\n1.5,2020-11-3\r\nlots,NULL\r\n7\r\n")
    for free_text in (False, True):
        raw_df = read_csv(spark, str(path), free_text, null_text="NULL")
        assert list(
            row_multiset(parse_columns(raw_df, {"cal_dt": "date", "qty": MEASURE_TYPE}))
        ) == [
            (date(2020, 11, 3), Decimal("1.5")),
            (None, None),
            (None, 7),
        ]
    with pytest.raises(ValueError, match="store_key"):
        parse_columns(raw_df, {"store_key": "string"})


def test_read_csv_fails_on_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("qty,amt\n1,2\n")
    (tmp_path / "b.csv").write_text("amt,qty\n2,1\n")
    with pytest.raises(JOB_FAILURES):
        read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(("table", "limit"), [("sales", 50_000), ("products", 500)])
def test_part_files_do_not_exceed_size_limit(spark, hostile, tmp_path, table, limit):
    df = getattr(hostile, table)
    output_dir = tmp_path / "file.csv"
    rows_written = write_csv(df, str(output_dir), max_piece_bytes=limit)
    file_sizes = [part_file.stat().st_size for part_file in output_dir.glob("part-*")]
    assert len(file_sizes) > 1 and max(file_sizes) <= limit
    assert (
        rows_written
        == df.count()
        == read_csv(spark, str(output_dir), free_text=True).count()
    )


def test_rerun_overwrites_only_its_partitions_and_is_visible_in_table(
    spark, pairs, tmp_path
):
    output = FactOutput(spark, str(tmp_path))
    output.write(pairs((1, 10)), "20210101")
    output.write(pairs((1, 20), (2, 20)), "20210102")
    output.register("reruns")
    assert spark.table("reruns").count() == 3

    rerun_df = pairs((1, 21), (3, 30)).withColumn(
        "run", expr("string(20210100 + value DIV 10)")
    )
    output.write_runs(rerun_df, ["20210102", "20210103", "20210104"])
    output.register("reruns")
    expected = [(1, 10, 20210101), (1, 21, 20210102), (3, 30, 20210103)]
    assert sorted(row_multiset(spark.table("reruns")).elements()) == expected
    assert output.runs() == ["20210101", "20210102", "20210103", "20210104"]
    footers = [
        pq.read_metadata(part_file) for part_file in tmp_path.glob("date=*/*.parquet")
    ]
    codecs = {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }
    assert codecs == {"GZIP"}


def test_rerun_without_rows_clears_its_partition(spark, pairs, tmp_path):
    output = FactOutput(spark, str(tmp_path))
    run_dates = ["20210101", "20210102"]
    df = pairs((1, 10), (2, 20)).withColumn("run", expr("string(20210100 + key)"))
    output.write_runs(df, run_dates)
    output.write_runs(df.where("key = 2"), run_dates)
    assert output.runs() == run_dates
    assert row_multiset(output.read(*run_dates)) == {(2, 20, 20210102): 1}


def test_dimension_preserves_source_date_columns_on_name_collision(
    spark, pairs, tmp_path
):
    output = DimensionOutput(spark, str(tmp_path), "calendar")
    output.write(pairs((1, 10)).toDF("date", "run_date"), "20210101")
    output.register("own_dates")
    file_row = output.read("20210101").first()
    table_row = spark.table("own_dates").first()
    assert file_row.asDict() == {
        "date": "1",
        "source_run_date": "10",
        "run_date": 20210101,
    }
    assert table_row.asDict() == {
        "source_date": "1",
        "run_date": "10",
        "date": 20210101,
    }


def test_failed_run_is_not_published(spark, pairs, tmp_path):
    output = FactOutput(spark, str(tmp_path))
    output.write(pairs((1, 10)), "20210101")
    with pytest.raises(JOB_FAILURES):
        output.write(failing(spark.range(1)), "20210102")
    assert output.newest_run() == "20210101"


def test_table_supports_relative_path_with_spaces(spark, pairs, tmp_path):
    output = DimensionOutput(spark, os.path.relpath(tmp_path / "last night's"), "store")
    output.write(pairs((1, 10)), "20210101")
    output.register("relative")
    for df in (spark.table("relative"), output.read("20210101")):
        assert row_multiset(df) == {("1", "10", 20210101): 1}


def test_register_rejects_existing_table_with_different_location(
    spark, pairs, tmp_path
):
    first, second = (
        FactOutput(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    for output in (first, second):
        output.write(pairs((1, 10)), "20210101")
    first.register("taken")
    with pytest.raises(ValueError, match="does not lie over"):
        second.register("taken")


def test_upsert_rewrites_only_affected_partitions(spark, pairs, tmp_path):
    table = StoredTable(spark, str(tmp_path), col("key") % 2)
    table.upsert(pairs((1, 10), (2, 20), (3, 30), (None, 40)), ["key"], batch=1)
    table.upsert(pairs((1, None), (5, 50), (None, 41)), ["key"], batch=2)

    reopened = StoredTable(spark, str(tmp_path), col("key") % 2)
    assert dict(reopened.read().collect()) == {1: None, 2: 20, 3: 30, 5: 50, None: 41}
    rewritten = reopened.read(reopened.last_written_partitions())
    replaced = spark.read.parquet(*reopened.unused_folders())
    assert dict(rewritten.collect()).keys() == {1, 3, 5, None}
    assert dict(replaced.collect()) == {1: 10, 3: 30, None: 40}
    assert reopened.has_batch(2) and not reopened.has_batch(3)


def test_failed_merge_leaves_previous_state_readable(spark, pairs, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(pairs((1, 10)), batch=1)
    with pytest.raises(JOB_FAILURES):
        table.merge(pairs((2, 20)), ["key"], failing, batch=2)

    reopened = StoredTable(spark, str(tmp_path))
    assert row_multiset(reopened.read()) == {(1, 10): 1}
    assert reopened.progress == {"batch": 1}


def test_reopened_table_keeps_original_bucket_count(spark, tmp_path):
    store_products = spark.range(99).selectExpr("1 AS store_key", "id AS prod_key")
    StoredTable(spark, str(tmp_path), buckets=5).upsert(
        store_products, store_products.columns
    )
    reopened = StoredTable(spark, str(tmp_path), buckets=2)
    assert len(reopened.last_written_partitions()) == 5
    reopened.upsert(store_products.where("prod_key = 7"), store_products.columns)
    assert len(reopened.last_written_partitions()) == 1
    assert_same_rows(reopened.read(), store_products)


def test_compaction_minimizes_file_count_and_preserves_table_state(
    spark, pairs, tmp_path, monkeypatch
):
    table = StoredTable(spark, str(tmp_path), col("key"))
    table.append(pairs((2, 0)), batch=0)
    for batch_id in range(1, 4):
        table.append(
            pairs((1, batch_id), (1, batch_id), (1, 0), (None, batch_id)),
            batch=batch_id,
        )
    expected_rows = row_multiset(table.read())
    untouched_files = table.read(["2"]).inputFiles()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "create_atomically", lambda *_: 1 / 0)
        table.compact(4)
    assert row_multiset(StoredTable(spark, str(tmp_path)).read()) == expected_rows

    assert len(table.compact(4)) == 2 and table.compact(4) == []
    table.retire()
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert sorted(row_counts) == [1, 1, 3, 4, 4] and table.unused_folders() == []
    assert (
        row_multiset(table.read()) == expected_rows
        and table.read(["2"]).inputFiles() == untouched_files
    )
    assert StoredTable(spark, str(tmp_path)).has_batch(3)


def test_cleanup_preserves_files_from_earlier_runs(spark, pairs, tmp_path):
    StoredTable(spark, str(tmp_path)).append(pairs((1, 10)))
    table = StoredTable(spark, str(tmp_path))
    for value in (20, 30):
        table.overwrite(pairs((1, value)))
    table.retire()
    assert row_multiset(spark.read.parquet(*table.unused_folders())) == {(1, 10): 1}


def test_repeated_appends_stay_within_max_folders(spark, pairs, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_FOLDERS", 3)
    table = StoredTable(spark, str(tmp_path))
    for batch_id in range(8):
        table.append(pairs((batch_id, 0)), batch=batch_id)
        assert len(table.read().inputFiles()) <= 3
    assert table.read().count() == 8


def test_stale_writer_cannot_overwrite_concurrent_commit(spark, pairs, tmp_path):
    writer, stale_writer = (StoredTable(spark, str(tmp_path)) for _ in range(2))
    writer.append(pairs((1, 10)))
    with pytest.raises(FileExistsError):
        stale_writer.append(pairs((2, 20)))


def test_scratch_dirs_are_under_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    scratch_dirs = {scratch_folder(spark, "trial") for _ in range(2)}
    assert len(scratch_dirs) == 2 and all(
        path.startswith(checkpoint_dir) for path in scratch_dirs
    )
