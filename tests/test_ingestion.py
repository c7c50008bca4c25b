"""Test the files, tables and logs that the landing and cleaning jobs produce."""

import csv
import io
import logging
import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.awkward_data import INVALID_DATES, make_edge_case_tables
from tests.helpers import (
    EXPORT_HEADER,
    assert_same_rows,
    parse_timestamp,
    run_reference_sql,
    make_sale,
    stored,
    write_tables,
)
from tillsight.plans import ingestion
from tillsight.plans.customers import customer_features
from tillsight.runtime import session_settings, create_literal_df
from tillsight.sources import exports

FIELD_TEXT = st.text(st.sampled_from('ab ,"\\\t#é小'), max_size=6)


def test_cleaning_quarantines_invalid_dates_logs_counts_and_overwrites_output(
    spark, awkward_dir, small_dir, out_dir, caplog
):
    ingestion.clean_transactions(spark, small_dir, out_dir)
    with caplog.at_level(logging.INFO, "tillsight"):
        clean_count = ingestion.clean_transactions(spark, awkward_dir, out_dir).count()
    raw_count = len(make_edge_case_tables()["transactions_raw"])
    assert (
        f"Read {raw_count} rows, dropped {raw_count - clean_count} and kept {clean_count}."
        in caplog.messages
    )
    assert caplog.messages[-1].count("Row(") == 5
    clean_df = stored(spark, out_dir, "clean_transactions")
    assert_same_rows(clean_df, run_reference_sql(awkward_dir, "clean_transactions"))
    quarantined_df = stored(spark, out_dir, "unreadable_dates").select("invoice_date")
    assert_same_rows(quarantined_df, list(zip(INVALID_DATES)))


def test_features_are_invariant_to_raw_row_order_and_duplicates(
    spark, awkward_dir, tmp_path
):
    rows = make_edge_case_tables()["transactions_raw"]
    reordered_dir = write_tables(tmp_path, transactions_raw=rows[::-1] + rows[::3])
    assert_same_rows(
        customer_features(spark, reordered_dir), customer_features(spark, awkward_dir)
    )


def test_missing_raw_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingestion.clean_transactions(spark, str(tmp_path))


def test_directory_ingestion_matches_table_ingestion(spark, tmp_path, out_dir):
    long_csv = "".join(f"{n},A,MUG,{n},day,2.5,7,Arland\n" for n in range(200))
    reversed_csv = "\n".join(long_csv.split("\n")[:-1][::-1]) + "\n"
    contents = [
        "",
        "",
        "\n",
        long_csv,
        long_csv,
        reversed_csv,
        "a\r\nb",
        "a\rb\n",
        "a\nb\n",
    ]
    files = make_edge_case_tables()["export_files"] + [
        (f"more {n}+%.CSV", parse_timestamp(f"2024-04-{20 - n}"), text)
        for n, text in enumerate(contents)
    ]
    table_dir = write_tables(tmp_path / "table", export_files=files)
    export_dir = tmp_path / "export_files"
    export_dir.mkdir()
    (export_dir / "notes.txt").write_text("not an export")
    (export_dir / "empty.txt").touch()
    for name, landed_at, content in files:
        (export_dir / name).write_bytes(content.encode())
        os.utime(export_dir / name, (landed_at.timestamp(), landed_at.timestamp()))
    # Use tiny partitions to split files across tasks, simulating large inputs. The binaryFile
    # limit ensures that no file is loaded whole into a single value.
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.sources.binaryFile.maxLength": "1",
    }
    with session_settings(spark, spark_conf):
        landed_df = ingestion.land_export_files(spark, str(tmp_path), out_dir)
        manifest = ingestion.export_file_manifest(spark, str(tmp_path)).toArrow()
    assert_same_rows(landed_df, run_reference_sql(table_dir, "land_export_files"))
    assert_same_rows(
        stored(spark, out_dir, "export_rejects"),
        run_reference_sql(table_dir, "export_rejects"),
    )
    assert_same_rows(manifest, run_reference_sql(table_dir, "export_file_manifest"))


@pytest.mark.parametrize("folder_exists", [True, False])
def test_missing_exports_log_warning_and_return_empty_table(
    spark, tmp_path, caplog, folder_exists
):
    if folder_exists:
        (tmp_path / "export_files").mkdir()
    landed_df = ingestion.land_export_files(spark, str(tmp_path))
    assert (landed_df.count(), len(landed_df.columns)) == (0, 9)
    assert "no export lines" in caplog.text


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.tuples(FIELD_TEXT, FIELD_TEXT, FIELD_TEXT), min_size=30, max_size=60)
)
def test_quoted_csv_fields_round_trip(spark, texts):
    rows = [
        (first, "A", middle, 1, "day", 2.5, "7", last) for first, middle, last in texts
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([EXPORT_HEADER.split(","), *rows])
    files_df = create_literal_df(
        spark, [("f", buffer.getvalue())], "file_name string, content string"
    )
    landed_df = exports.select_landed_lines(
        exports.parse_export_lines(exports.explode_file_lines(files_df))
    )
    assert_same_rows(
        landed_df, [("f", *(field or None for field in row)) for row in rows]
    )


def test_clean_csv_is_readable_by_standard_csv_parser(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path, transactions_raw=[make_sale(description=' 9" MUG,\nA\\B ')]
    )
    for _ in range(2):
        ingestion.export_clean_csv(spark, data_dir, out_dir)
    (csv_path,) = Path(out_dir, "clean_csv").glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        (row,) = csv.DictReader(csv_file)
    assert (row["description"], row["invoice_date"]) == (
        ' 9" MUG,\nA\\B ',
        "2024-03-04 10:00:00",
    )


def test_downstream_jobs_run_on_imported_orders(spark, small_dir, out_dir):
    ingestion.import_orders(spark, small_dir, out_dir)
    clean_df = ingestion.clean_transactions(spark, f"{out_dir}/imported_orders")
    expected = run_reference_sql(
        small_dir, "transactions_from_orders", "SELECT DISTINCT * FROM result"
    )
    assert_same_rows(clean_df, expected)
