"""The output directory for a job's tables and models."""

import logging
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsight.runtime import new_shared_path
from tillsight.sources import folders
from tillsight.sources.tables import has_table, table_path

log = logging.getLogger(__name__)

# Spark readers skip directories whose names start with an underscore.
RETIRED = "_retired"


class Workspace:
    """Named Parquet tables under one root directory, with the same layout as the input tables.

    The root defaults to a new directory in ``spark.checkpoint.dir``. Writes return the stored
    table, so downstream steps read it instead of recomputing it.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_shared_path(spark)

    def path(self, name: str) -> str:
        """Return the path of a file or directory in the workspace."""
        return f"{self.root}/{name}"

    def child(self, name: str) -> "Workspace":
        """Return a workspace rooted at the named subdirectory."""
        return Workspace(self.spark, self.path(name))

    @property
    def models(self) -> "Workspace":
        """The workspace for fitted models. Its root can be used as the ``model_dir`` setting."""
        return self.child("models")

    def has(self, table: str) -> bool:
        """Return whether the table exists and has data files."""
        return has_table(self.spark, self.root, table)

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read an existing table. ``schema`` is required if the table has no data files."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(table_path(self.root, table))

    def write(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` as a table, overwriting any existing table of that name."""
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            table_path(self.root, table), mode="overwrite", partitionBy=partition_by
        )
        return self._read_like(table, df)

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: str
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df``, and return the whole table."""
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            table_path(self.root, table), mode="overwrite", partitionBy=partition_by
        )
        return self._read_like(table, df)

    def quarantine(self, table: str, df: DataFrame) -> None:
        """Write rejected rows to a table, and log a warning if there are any."""
        if count := self.write(table, df).count():
            log.warning(
                "%d rows were set aside in %s.", count, table_path(self.root, table)
            )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table without modifying its existing files."""
        df.write.parquet(table_path(self.root, table), mode="append")

    def retire(self, names: Iterable[str]) -> None:
        """Archive the named directories by moving them to a timestamped directory in ``_retired``.

        Nothing is deleted, so they can be restored until an operator removes the archive.
        """
        archive_dir = self.path(
            f"{RETIRED}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
        )
        for name in names:
            if folders.exists(self.spark, self.path(name)):
                folders.move(self.spark, self.path(name), f"{archive_dir}/{name}")
                log.info("The earlier %s is now in %s.", name, archive_dir)

    def _read_like(self, table: str, df: DataFrame) -> DataFrame:
        stored_df = self.read(table, df.schema)
        return stored_df.select(
            *(f"`{name.replace('`', '``')}`" for name in df.columns)
        )
