"""Schemas of the input tables and of cleaned invoice lines."""

LINE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

RAW_LINE_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity int, "
    "invoice_date string, unit_price double, customer_id string, country string"
)
CLEAN_LINE_SCHEMA = RAW_LINE_SCHEMA.replace(
    "invoice_date string", "invoice_date timestamp"
)

# Most jobs need these columns only for deduplication, so the narrow schema stores a hash instead.
DETAIL_COLUMNS = ("stock_code", "description", "country")
NARROW_LINE_SCHEMA = (
    "invoice_no string, quantity int, invoice_date timestamp, unit_price double, "
    "customer_id string, fingerprint bigint"
)

TABLE_SCHEMAS = {
    "transactions_raw": f"{RAW_LINE_SCHEMA}, loaded_at timestamp",
    "clean_transactions": CLEAN_LINE_SCHEMA,
    "segment_summary": (
        "cluster int, customer_count bigint, avg_recency double, avg_frequency double, "
        "avg_monetary double, segment_label string"
    ),
    "export_files": "file_name string, landed_at timestamp, content string",
    "forecast_files": "file_name string, stock_code string, issued_on date, content string",
    "product_stock": "stock_code string, units_per_box int, on_hand bigint",
    "tracking_files": "file_path string, content string",
    "experiments": "experiment_id string, name string, lifecycle_stage string",
    "tracked_runs": (
        "run_id string, experiment_id string, run_name string, status string, "
        "lifecycle_stage string, user_id string, start_time timestamp, end_time timestamp"
    ),
    "run_metrics": "run_id string, metric string, value double, step bigint, logged_at timestamp",
    "run_params": "run_id string, param string, value string",
    "run_tags": "run_id string, tag string, value string",
    "cluster_models": (
        "model_id bigint, saved_at timestamp, divisors array<double>, centers array<array<double>>"
    ),
    "tree_models": "model_id bigint, task string, saved_at timestamp, classes array<string>",
    "tree_nodes": (
        "model_id bigint, tree_no int, node_no int, feature int, threshold double, "
        "left_no int, right_no int, class_counts array<bigint>"
    ),
    "events": (
        "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, "
        "props string"
    ),
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double, l_extendedprice double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp",
    "customer": "c_custkey bigint, c_nationkey int",
    "nation": "n_nationkey int, n_name string",
    "part": "p_partkey bigint, p_name string",
}
