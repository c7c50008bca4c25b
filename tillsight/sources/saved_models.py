"""Save and load clusterings and forests. Their size is data-independent and checked on load."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.centroids import Clustering
from tillsight.operators.forests import Forest
from tillsight.operators.tree_walk import pack_tree
from tillsight.runtime import collect_bounded, create_literal_df
from tillsight.sources import folders
from tillsight.sources.run_store import now
from tillsight.sources.schemas import TABLE_SCHEMAS
from tillsight.sources.tables import read_table, read_table_or_empty
from tillsight.sources.workspace import Workspace

FIRST_MODEL_ID = 1
MAX_MODELS = 10_000
MAX_NODES = 2_000_000
# A model directory holds one published tree model per task, under these ids.
PUBLISHED_IDS = {"segment": 1, "churn": 2}


def _select_latest_model(models: DataFrame) -> DataFrame:
    return models.orderBy(F.desc("saved_at"), F.desc("model_id")).limit(1)


def load_clusterings(
    spark: SparkSession, model_dir: str, newest_only: bool = False
) -> list[Clustering]:
    """Load all saved clustering models ordered by id, or only the latest one."""
    models = read_table_or_empty(spark, model_dir, "cluster_models")
    selected_df = (_select_latest_model(models) if newest_only else models).select(
        *Clustering._fields
    )
    return sorted(
        Clustering(*row)
        for row in collect_bounded(selected_df, MAX_MODELS, "clusterings")
    )


def load_forests(
    spark: SparkSession, model_dir: str, task: str, newest_only: bool = False
) -> list[Forest]:
    """Load all saved ``segment`` or ``churn`` models ordered by id, or only the latest one."""
    models = read_table_or_empty(spark, model_dir, "tree_models").filter(
        F.col("task") == task
    )
    selected_df = (_select_latest_model(models) if newest_only else models).select(
        "model_id", "classes"
    )
    classes_by_model = dict(collect_bounded(selected_df, MAX_MODELS, "tree models"))
    if not classes_by_model:
        return []
    nodes_df = read_table(spark, model_dir, "tree_nodes").filter(
        F.col("model_id").isin(*classes_by_model)
    )
    trees_by_model = {model_id: defaultdict(list) for model_id in classes_by_model}
    for node in sorted(collect_bounded(nodes_df, MAX_NODES, "tree nodes")):
        trees_by_model[node.model_id][node.tree_no].append(node)
    return [
        Forest(
            model_id,
            classes_by_model[model_id],
            list(map(pack_tree, trees_by_model[model_id].values())),
        )
        for model_id in sorted(classes_by_model)
    ]


def save_clustering(models: Workspace, model: Clustering) -> int:
    """Overwrite ``cluster_models`` with this model and its feature scaling, and return its id."""
    models.write(
        "cluster_models", _clustering_to_df(models.spark, FIRST_MODEL_ID, model)
    )
    return FIRST_MODEL_ID


def add_clustering(models: Workspace, model: Clustering, above: int) -> int:
    """Append a new clustering model version and return its id, which is greater than ``above``."""
    saved_models = (
        load_clusterings(models.spark, models.root)
        if models.has("cluster_models")
        else []
    )
    model_id = max([above, *(saved.model_id for saved in saved_models)]) + 1
    models.append("cluster_models", _clustering_to_df(models.spark, model_id, model))
    return model_id


def _clustering_to_df(
    spark: SparkSession, model_id: int, model: Clustering
) -> DataFrame:
    row = (model_id, now(), model.divisors, model.centers)
    return create_literal_df(spark, [row], TABLE_SCHEMAS["cluster_models"])


def save_fitted(models: Workspace, name: str, model: PipelineModel) -> str:
    """Save an MLlib model, overwriting any model with the same name, and return its path."""
    model.write().overwrite().save(models.path(name))
    return models.path(name)


def published_folders(task: str) -> list[str]:
    """Return a task's ``publish_trees`` partition paths, relative to the model directory."""
    tables = ("tree_models", "tree_nodes")
    return [f"{table}.parquet/model_id={PUBLISHED_IDS[task]}" for table in tables]


def publish_trees(
    models: Workspace,
    task: str,
    name: str,
    classes: Sequence[str],
    divisors: Sequence[float] = (1.0, 1.0, 1.0),
) -> None:
    """Publish the MLlib tree or forest saved as ``name`` as the scoring model for a task.

    Its nodes are written to ``tree_nodes``, with split thresholds multiplied by ``divisors`` to
    undo feature scaling.
    """
    spark = models.spark
    model_id = PUBLISHED_IDS[task]
    (nodes_path,) = folders.glob(spark, f"{models.path(name)}/stages/*Classifier*/data")
    raw_nodes_df = spark.read.parquet(nodes_path)
    if "treeID" in raw_nodes_df.columns:
        flattened_df = raw_nodes_df.select("treeID", "nodeData.*")
    else:
        flattened_df = raw_nodes_df.withColumn("treeID", F.lit(0))

    feature_index = F.col("split.featureIndex")
    threshold = F.get("split.leftCategoriesOrThreshold", 0) * F.get(
        F.lit(list(divisors)), feature_index
    )
    nodes_df = flattened_df.select(
        F.lit(model_id).alias("model_id"),
        F.col("treeID").alias("tree_no"),
        F.col("id").alias("node_no"),
        feature_index.alias("feature"),
        F.zeroifnull(threshold).alias("threshold"),
        F.col("leftChild").alias("left_no"),
        F.col("rightChild").alias("right_no"),
        F.col("impurityStats").cast("array<bigint>").alias("class_counts"),
    )
    metadata_df = create_literal_df(
        spark, [(model_id, task, now(), classes)], TABLE_SCHEMAS["tree_models"]
    )
    models.replace_partitions("tree_nodes", nodes_df, "model_id")
    models.replace_partitions("tree_models", metadata_df, "model_id")
