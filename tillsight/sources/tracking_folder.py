"""Parse the file-based run store: small text files under ``experiment_id/run_id/``.

A run has a ``meta.yaml`` of flat ``name: text`` lines, one file per parameter and tag, and one
file per metric with lines of ``milliseconds value step``. An experiment may have a ``meta.yaml``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.parsing import (
    DECIMAL_PATTERN,
    is_full_match,
    parse_epoch_millis,
    parse_integer,
)
from tillsight.runtime import materialize, union_all
from tillsight.sources import folders
from tillsight.sources.tables import read_table_or_empty

RUN_KEY = ["experiment_id", "run_id"]
FACT_COLUMNS = (*RUN_KEY, "kind", "name", "text_value", "value", "step", "logged_at")

META_FILE = "meta.yaml"
GRID_FILE = "artifacts/config.json"
OTHER_ARTIFACT_PATTERN = rf"[^/]+/[^/]+/(?!{GRID_FILE}\z)artifacts/"
META_FIELDS = (
    "run_name",
    "status",
    "lifecycle_stage",
    "user_id",
    "start_time",
    "end_time",
)
# Run statuses, ordered by their 1-based code in meta.yaml.
STATUS_NAMES = ("RUNNING", "SCHEDULED", "FINISHED", "FAILED", "KILLED")


def read_tracking_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per file with ``file_path``, its three components and ``content``.

    Files are read from the ``tracking_files`` directory if it exists, and otherwise from the
    table of that name. ``rest`` is the path relative to the run directory, or null outside a run.
    """
    tracking_dir = f"{data_dir}/tracking_files"
    if folders.exists(spark, tracking_dir):
        non_empty_files_df, empty_files_df = folders.read_files(
            spark, tracking_dir, recursive=True
        )
        # Opening files dominates the cost, so read them once and skip potentially large artifacts.
        is_other_artifact = F.col("_metadata.file_path").rlike(
            f"/tracking_files/{OTHER_ARTIFACT_PATTERN}"
        )
        empty_files_df = empty_files_df.filter(
            ~F.col("file_path").rlike(f"^{OTHER_ARTIFACT_PATTERN}")
        )
        contents_df = non_empty_files_df.filter(~is_other_artifact).select(
            "file_path", F.col("content").cast("string")
        )
        files_df = materialize(
            contents_df.union(empty_files_df.withColumn("content", F.lit("")))
        )
    else:
        files_df = read_table_or_empty(spark, data_dir, "tracking_files")
    path_parts = F.split("file_path", "/", 3)
    return files_df.withColumns(
        {
            name: F.get(path_parts, index)
            for index, name in enumerate([*RUN_KEY, "rest"])
        }
    )


def select_grid_files(files_df: DataFrame) -> DataFrame:
    """Select the hyperparameter grid files logged by runs."""
    return files_df.filter(F.col("rest") == GRID_FILE).select("file_path", "content")


def parse_tracking_files(files_df: DataFrame) -> DataFrame:
    """Parse tracking files into the input of ``select_run_facts`` and ``select_rejected_entries``.

    A run without a status in its ``meta.yaml`` is invalid, and all its files are rejected.
    """
    kind = F.regexp_extract("rest", r"(?s)\A(metric|param|tag)s/.", 1)
    valid_runs_df = _select_valid_meta_files(files_df).select(
        *RUN_KEY, F.lit(True).alias("intact")
    )
    flagged_df = (
        files_df.withColumns(
            {"kind": kind, "name": F.regexp_replace("rest", r"\A[^/]*/", "")}
        )
        .filter((F.col("kind") != "") | (F.col("rest") == META_FILE))
        .join(valid_runs_df, RUN_KEY, "left")
    )
    valid_df = flagged_df.filter("intact")
    parsed_dfs = [
        _parse_meta_facts(files_df),
        _parse_metric_lines(valid_df.filter(F.col("kind") == "metric")),
        valid_df.filter(F.col("kind").isin("param", "tag")).select(
            *RUN_KEY, "kind", "name", F.col("content").alias("text_value")
        ),
        flagged_df.filter(F.col("intact").isNull()).select(
            "file_path",
            F.col("content").alias("text_value"),
            F.lit("broken_run").alias("reason"),
        ),
    ]
    return union_all(parsed_dfs)


def select_run_facts(parsed_df: DataFrame) -> DataFrame:
    """Return one row per distinct run field, metric point, parameter and tag."""
    return parsed_df.filter(F.col("reason").isNull()).select(*FACT_COLUMNS).distinct()


def select_rejected_entries(parsed_df: DataFrame) -> DataFrame:
    """Select malformed metric lines, and whole files of invalid runs (with a null ``line_no``)."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        "file_path", "line_no", F.col("text_value").alias("text"), "reason"
    )


def parse_runs(files_df: DataFrame) -> DataFrame:
    """Parse valid runs into ``tracked_runs`` rows.

    A field that is missing, empty, unparseable or has conflicting values becomes null. A run found
    under several experiments is assigned to the lexicographically smallest experiment id.
    """

    def unique_value_or_null(name: str) -> Column:
        value = F.when(F.col("name") == name, F.col("text_value"))
        min_value = F.min(value)
        return F.when(
            (min_value == F.max(value)) & ~min_value.isin("", "null"), min_value
        ).alias(name)

    status_by_code = F.create_map(
        *(
            F.lit(str(item))
            for entry in enumerate(STATUS_NAMES, start=1)
            for item in entry
        )
    )
    return (
        _parse_meta_facts(files_df)
        .groupBy("run_id")
        .agg(
            F.min("experiment_id").alias("experiment_id"),
            *map(unique_value_or_null, META_FIELDS),
        )
        .withColumns(
            {
                "status": F.try_element_at(status_by_code, "status"),
                "start_time": parse_epoch_millis(F.col("start_time")),
                "end_time": parse_epoch_millis(F.col("end_time")),
            }
        )
    )


def parse_experiments(files_df: DataFrame) -> DataFrame:
    """Parse experiments into ``experiments`` rows. A missing name defaults to the id."""
    experiment_meta = F.when(
        F.isnull("rest") & (F.col("run_id") == META_FILE), F.col("content")
    )

    def extract_field(name: str, default: Column) -> Column:
        value = F.max(
            F.regexp_extract(experiment_meta, rf"(?m)^{name}: ('?)(.*)\1$", 2)
        )
        return F.coalesce(F.nullif(value, F.lit("")), default).alias(name)

    return (
        files_df.filter(F.isnotnull("run_id"))
        .groupBy("experiment_id")
        .agg(
            extract_field("name", F.col("experiment_id")),
            extract_field("lifecycle_stage", F.lit("active")),
        )
    )


def _select_valid_meta_files(files_df: DataFrame) -> DataFrame:
    has_status = F.col("content").rlike(r"(?:\A|\n)status: ")
    return files_df.filter((F.col("rest") == META_FILE) & has_status)


def _parse_meta_facts(files_df: DataFrame) -> DataFrame:
    key_value = F.split("line", ": ", 2)
    return (
        _select_valid_meta_files(files_df)
        .select(
            *RUN_KEY,
            F.explode(F.split("content", folders.LINE_END_PATTERN)).alias("line"),
        )
        .select(
            *RUN_KEY,
            F.lit("meta").alias("kind"),
            F.get(key_value, 0).alias("name"),
            F.regexp_replace(F.get(key_value, 1), r"(?s)\A'(.*)'\z", "$1").alias(
                "text_value"
            ),
        )
        .filter(F.col("name").isin(*META_FIELDS) & F.col("text_value").isNotNull())
    )


def _parse_metric_lines(metric_files_df: DataFrame) -> DataFrame:
    line_text = F.col("line_text")
    epoch_millis, value, step = (
        F.get(F.split(line_text, " ", 3), index) for index in range(3)
    )
    parsed_columns = {
        "logged_at": parse_epoch_millis(epoch_millis),
        "value": F.when(
            is_full_match(value, f"{DECIMAL_PATTERN}|nan|-?inf"),
            value.try_cast("double"),
        ),
        "step": parse_integer(F.coalesce(step, F.lit("0")), "bigint"),
    }
    is_malformed = F.isnull("logged_at") | F.isnull("value") | F.isnull("step")
    files_df = metric_files_df.select("file_path", *RUN_KEY, "kind", "name", "content")
    return (
        folders.split_lines(files_df, "file_path")
        .filter(line_text != "")
        .withColumns(parsed_columns)
        .withColumn("reason", F.when(is_malformed, "bad_metric_line"))
        .withColumn("text_value", F.when(is_malformed, line_text))
        .drop("line_text")
    )
