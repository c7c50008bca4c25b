"""Reports over the run store.

A run's history may be very long and one experiment may hold most runs, so "latest" and "best" are
computed with aggregations, which combine map-side before the shuffle, rather than with windows.
"""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import seconds_between
from tillsight.functions.parsing import finite_or_null
from tillsight.operators.elbow import find_elbow_points
from tillsight.operators.joins import join_lookup
from tillsight.operators.ranking import with_rank
from tillsight.runtime import materialize, union_all

SWEEP_RUN_NAME = "Customer_Clustering"
COST_METRIC = "WCSS"
SILHOUETTE_METRIC = "silhouette_score"
FINAL_SILHOUETTE_METRIC = "final_silhouette_score"
COMPARED_METRICS = ("accuracy", "auc")

# Map metric and parameter names to their columns in the run overview.
OVERVIEW_METRICS = {
    "accuracy": "accuracy",
    "auc": "auc",
    COST_METRIC: "wcss",
    SILHOUETTE_METRIC: SILHOUETTE_METRIC,
    FINAL_SILHOUETTE_METRIC: FINAL_SILHOUETTE_METRIC,
}
OVERVIEW_PARAMS = {"optimal_k": "optimal_k", "model_type": "model_type"}
# Tags whose name contains this hold long generated JSON and are excluded from reports.
MODEL_HISTORY_TAG = "log-model.history"
MODEL_TAG = "artifact.model"
# Model display names, keyed by lowercase run name.
MODEL_LABELS = {
    "logisticregression": "Logistic Regression",
    "decisiontree": "Decision Tree",
    "randomforest": "Random Forest",
}


def _filter_active(df: DataFrame) -> DataFrame:
    return df.filter(F.col("lifecycle_stage") == "active")


def _latest_run_id() -> Column:
    return F.min(F.struct(-F.unix_micros("start_time"), "run_id"))["run_id"]


def _drop_model_history_tags(tags: DataFrame) -> DataFrame:
    return tags.filter(~F.col("tag").contains(MODEL_HISTORY_TAG))


def get_latest_finished_runs(runs: DataFrame) -> DataFrame:
    """Return the most recently started active, finished run per experiment and run name."""
    finished = _filter_active(runs).filter(F.col("status") == "FINISHED")
    latest_ids = finished.groupBy("experiment_id", "run_name").agg(
        _latest_run_id().alias("run_id")
    )
    return runs.join(latest_ids, "run_id", "left_semi")


def deduplicate_metric_steps(metrics: DataFrame) -> DataFrame:
    """Keep the last logged point per run, metric and step, breaking ties by the largest value."""
    last_logged = F.max(F.struct("logged_at", "value"))
    return (
        metrics.groupBy("run_id", "metric", "step")
        .agg(last_logged.alias("point"), F.count("*").alias("write_count"))
        .select(
            "run_id", "metric", "step", "point.value", "point.logged_at", "write_count"
        )
    )


def get_latest_metrics(metrics: DataFrame) -> DataFrame:
    """Return the highest-step point per run and metric; ties follow ``deduplicate_metric_steps``."""
    return (
        metrics.groupBy("run_id", "metric")
        .agg(F.max(F.struct("step", "logged_at", "value")).alias("point"))
        .select("run_id", "metric", "point.*")
    )


def build_metric_curves(metrics: DataFrame) -> DataFrame:
    """Apply ``deduplicate_metric_steps`` to distinct points and flag the last step ``is_latest``."""
    last_steps = metrics.groupBy("run_id", "metric").agg(
        F.max("step").alias("last_step")
    )
    last_points = last_steps.select(
        "run_id",
        "metric",
        F.col("last_step").alias("step"),
        F.lit(True).alias("is_latest"),
    )
    # Include the step in the join key to avoid skew from long metric histories.
    return (
        deduplicate_metric_steps(metrics.distinct())
        .join(last_points, ["run_id", "metric", "step"], "left")
        .fillna({"is_latest": False})
    )


def _pivot_by_run(
    df: DataFrame, pivot_col: str, columns: Mapping[str, str]
) -> DataFrame:
    return df.groupBy("run_id").agg(
        *(
            F.max(F.when(F.col(pivot_col) == pivot_value, F.col("value"))).alias(column)
            for pivot_value, column in columns.items()
        )
    )


def _select_run_metadata(runs: DataFrame) -> DataFrame:
    duration = seconds_between("start_time", "end_time").alias("duration_seconds")
    return _filter_active(runs).select(
        "run_id", "experiment_id", "run_name", "status", "start_time", duration
    )


def build_run_overview(
    runs: DataFrame, latest_metrics: DataFrame, params: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return every active run with its latest overview metrics, main parameters and tag list."""
    tag_list = F.transform(
        F.array_sort(F.collect_list(F.struct("tag", "value"))),
        lambda tag: F.concat(
            tag["tag"], F.lit("="), F.coalesce(tag["value"], F.lit(""))
        ),
    )
    return (
        _select_run_metadata(runs)
        .join(
            _pivot_by_run(latest_metrics, "metric", OVERVIEW_METRICS), "run_id", "left"
        )
        .join(_pivot_by_run(params, "param", OVERVIEW_PARAMS), "run_id", "left")
        .join(
            _drop_model_history_tags(tags)
            .groupBy("run_id")
            .agg(tag_list.alias("tags")),
            "run_id",
            "left",
        )
        .withColumn("tags", F.coalesce("tags", F.array()))
    )


def build_run_fields(
    latest_metrics: DataFrame, params: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return a string ``value`` per run and ``field``, such as ``metrics.auc`` or ``params.seed``."""

    def to_fields(df: DataFrame, key_col: str) -> DataFrame:
        field = F.concat(F.lit(f"{key_col}s."), key_col)
        return df.select("run_id", field.alias("field"), F.col("value").cast("string"))

    return union_all(
        map(
            to_fields,
            [latest_metrics, params, _drop_model_history_tags(tags)],
            ["metric", "param", "tag"],
        )
    )


def pivot_run_fields(runs: DataFrame, fields: DataFrame) -> DataFrame:
    """Return every active run with one column per field from ``build_run_fields``."""
    names = sorted(row.field for row in fields.select("field").distinct().collect())

    def extract_field(name: str, alias: str) -> Column:
        data_type = "double" if name.startswith("metrics.") else "string"
        return F.col("fields")[name].cast(data_type).alias(alias)

    field_map = F.map_from_entries(F.collect_set(F.struct("field", "value")))
    fields_by_run = fields.groupBy("run_id").agg(field_map.alias("fields"))
    metadata = _select_run_metadata(runs)
    return metadata.join(fields_by_run, "run_id", "left").select(
        *metadata.columns, *map(extract_field, names, _disambiguate_column_names(names))
    )


def summarize_run_outcomes(
    runs: DataFrame, metrics: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return every run with ``has_ended`` and ``has_model`` flags and its primary ``score``."""
    primary_metrics = get_latest_metrics(
        metrics.filter(F.col("metric").isin(FINAL_SILHOUETTE_METRIC, *COMPARED_METRICS))
    )
    scores = primary_metrics.groupBy("run_id").agg(F.max("value").alias("score"))
    models = tags.filter(F.col("tag") == MODEL_TAG).select(
        "run_id", F.col("value").alias("model")
    )
    return (
        runs.join(scores, "run_id", "left")
        .join(models, "run_id", "left")
        .withColumns(
            {"has_ended": F.isnotnull("end_time"), "has_model": F.isnotnull("model")}
        )
    )


def _disambiguate_column_names(names: Sequence[str]) -> list[str]:
    """Append underscores to colliding names; Spark cannot store columns differing only in case."""
    aliases = {}
    for name in names:
        alias = name
        while alias.lower() in aliases:
            alias += "_"
        aliases[alias.lower()] = alias
    return list(aliases.values())


def build_experiment_overview(experiments: DataFrame, runs: DataFrame) -> DataFrame:
    """Return every active experiment with counts of its active runs and the id of the latest."""
    counts = (
        _filter_active(runs)
        .groupBy("experiment_id")
        .agg(
            F.count("*").alias("run_count"),
            F.count_if(F.col("status") == "FINISHED").alias("finished_count"),
            _latest_run_id().alias("latest_run_id"),
        )
    )
    names = _filter_active(experiments).select("experiment_id", "name")
    return names.join(counts, "experiment_id", "left").fillna(0)


def _extract_sweep_points(metrics: DataFrame) -> DataFrame:
    """Return the cost and silhouette per run and k (the step). Non-finite values become null."""

    def get_metric_value(name: str) -> Column:
        return F.max(F.when(F.col("metric") == name, finite_or_null(F.col("value"))))

    return (
        deduplicate_metric_steps(
            metrics.filter(F.col("metric").isin(COST_METRIC, SILHOUETTE_METRIC))
        )
        .groupBy("run_id", F.col("step").alias("k"))
        .agg(
            get_metric_value(COST_METRIC).alias("cost"),
            get_metric_value(SILHOUETTE_METRIC).alias("silhouette"),
            F.bool_or(F.col("metric") == COST_METRIC).alias("cost_logged"),
        )
    )


def get_latest_sweep_curves(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return cost and silhouette by k for each experiment's latest clustering sweep."""
    sweeps = _filter_active(runs).filter(F.col("run_name") == SWEEP_RUN_NAME)
    latest_sweeps = sweeps.groupBy("experiment_id").agg(
        _latest_run_id().alias("run_id")
    )
    return join_lookup(
        _extract_sweep_points(metrics).filter("cost_logged"), latest_sweeps, ["run_id"]
    ).select("experiment_id", "run_id", "k", F.col("cost").alias("wcss"), "silhouette")


def select_k_per_sweep(metrics: DataFrame) -> DataFrame:
    """Select k by the elbow method and by best silhouette for sweeps with at least three points."""
    points = materialize(_extract_sweep_points(metrics))
    best_silhouettes = (
        points.filter(F.isnotnull("silhouette"))
        .groupBy("run_id")
        .agg(F.min(F.struct(-F.col("silhouette"), "k"))["k"].alias("silhouette_k"))
    )
    return (
        find_elbow_points(points.filter(F.isnotnull("cost")), "run_id")
        .filter(F.col("point_count") >= 3)
        .join(best_silhouettes, "run_id", "left")
        .withColumn("agrees", F.col("elbow_k") == F.col("silhouette_k"))
    )


def get_model_scores(
    runs: DataFrame, metrics: DataFrame, metric_names: Sequence[str]
) -> DataFrame:
    """Return each active run's display label and latest value of each named metric, if finite."""
    scores = (
        get_latest_metrics(metrics.filter(F.col("metric").isin(*metric_names)))
        .select("run_id", "metric", finite_or_null(F.col("value")).alias("score"))
        .filter(F.isnotnull("score"))
    )
    labels = F.create_map(
        *(F.lit(part) for entry in MODEL_LABELS.items() for part in entry)
    )
    ascii_lower = F.translate(
        "run_name", string.ascii_uppercase, string.ascii_lowercase
    )
    label = F.coalesce(
        F.try_element_at(labels, ascii_lower), F.nullif("run_name", F.lit("")), "run_id"
    )
    return (
        _filter_active(runs)
        .join(scores, "run_id")
        .select(
            "experiment_id", "metric", "run_id", label.alias("model_label"), "score"
        )
    )


def rank_models(
    runs: DataFrame, metrics: DataFrame, metric_names: Sequence[str] = COMPARED_METRICS
) -> DataFrame:
    """Return ``get_model_scores`` with each run's ``position`` within its experiment and metric."""
    return with_rank(
        get_model_scores(runs, metrics, metric_names),
        "position",
        ["experiment_id", "metric"],
        [F.desc("score"), F.asc("run_id")],
    )


def summarize_accuracy_by_parameter(
    runs: DataFrame, metrics: DataFrame, params: DataFrame
) -> DataFrame:
    """Compute mean and best accuracy of finished runs per model label, parameter and value."""
    scores = get_model_scores(
        runs.filter(F.col("status") == "FINISHED"), metrics, ["accuracy"]
    )
    return (
        scores.join(params, "run_id")
        .groupBy("model_label", "param", F.col("value").alias("param_value"))
        .agg(
            F.count("*").alias("run_count"),
            F.avg("score").alias("avg_accuracy"),
            F.max("score").alias("best_accuracy"),
            F.min(F.struct(-F.col("score"), "run_id"))["run_id"].alias("best_run_id"),
        )
    )
