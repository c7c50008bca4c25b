"""Test physical plans for column pruning, predicate pushdown and partial aggregation."""

import re

from tests.helpers import get_physical_plan
from tillsight.operators.features import aggregate_purchases
from tillsight.operators.grids import parse_grid_files
from tillsight.operators.joins import semi_join
from tillsight.plans.ingestion import cleaning_audit, raw_column_profile
from tillsight.plans.inputs import load_clean, load_clustered_customers
from tillsight.plans.segment_models import split_customers
from tillsight.plans.segments import rank_cluster_products
from tillsight.plans.tracking import compute_param_effects
from tillsight.settings import DEFAULTS
from tillsight.sources import exports
from tillsight.sources.batch_tables import KeyedTable
from tillsight.sources.tables import read_table
from tillsight.sources.workspace import Workspace


def test_cleaning_pushes_down_filters_and_shuffles_once(spark, small_dir):
    plan = get_physical_plan(load_clean(spark, small_dir))
    assert "GreaterThan(quantity,0)" in plan
    assert "loaded_at" not in plan
    assert plan.count("hashpartitioning") == 1
    assert plan.count("RLIKE") == 1


def test_customer_totals_use_partial_aggregation(spark, small_dir):
    plan = get_physical_plan(aggregate_purchases(load_clean(spark, small_dir)))
    assert "partial_sum" in plan
    assert "Sort" not in plan


def test_split_prunes_scan_to_three_columns(spark, small_dir):
    (read_schema,) = re.findall(
        r"ReadSchema: (.*)", get_physical_plan(split_customers(spark, small_dir))
    )
    assert read_schema == "struct<quantity:int,invoice_date:string,customer_id:string>"


def test_quality_reports_scan_the_table_once(spark, small_dir):
    for report in (cleaning_audit, raw_column_profile):
        assert get_physical_plan(report(spark, small_dir)).count("ReadSchema") == 1


def test_export_lines_are_parsed_once_without_python_udfs(spark, small_dir):
    parsed_df = exports.parse_export_lines(exports.read_export_lines(spark, small_dir))
    plan = get_physical_plan(exports.select_landed_lines(parsed_df))
    assert plan.count("from_csv") == 1
    assert "Python" not in plan


def test_valid_lines_from_directory_are_scanned_once_without_shuffle(spark, tmp_path):
    (tmp_path / "export_files").mkdir()
    (tmp_path / "export_files" / "a.csv").write_text("1,A,MUG,2,day,2.5,7,Arland")
    parsed_df = exports.parse_export_lines(
        exports.read_export_lines(spark, str(tmp_path))
    )
    plan = get_physical_plan(exports.select_landed_lines(parsed_df))
    assert plan.count("ReadSchema") == 1
    assert "Exchange" not in plan


def test_grids_are_parsed_without_python_udfs(spark, small_dir):
    assert "Python" not in get_physical_plan(
        parse_grid_files(read_table(spark, small_dir, "tracking_files"))
    )


def test_cluster_assignment_uses_no_joins_or_python_udfs(spark, small_dir):
    plan = get_physical_plan(load_clustered_customers(spark, small_dir, DEFAULTS))
    assert "Join" not in plan
    assert "Python" not in plan


def test_run_reports_push_down_filters(spark, small_dir):
    plan = get_physical_plan(compute_param_effects(spark, small_dir))
    assert "EqualTo(metric,accuracy)" in plan
    assert "EqualTo(status,FINISHED)" in plan


def test_broadcast_semi_join_filters_keyed_table_before_shuffle(spark):
    table = KeyedTable(Workspace(spark), "pairs", "key bigint, value bigint", ["key"])
    for batch_id in range(2):
        table.upsert(
            batch_id,
            spark.range(100).selectExpr("id AS key", f"id + {batch_id} AS value"),
        )
    matched_df = semi_join(table.read(), spark.range(1).toDF("key"))
    plan_nodes = re.findall(
        r"^\(\d+\) (\w+)", get_physical_plan(matched_df), re.MULTILINE
    )
    assert plan_nodes.index("BroadcastHashJoin") < plan_nodes.index("Exchange")
    assert matched_df.collect() == [(0, 1)]


def test_top_products_apply_partial_limit_before_shuffle(spark, small_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        rank_cluster_products(spark, small_dir)
    )
