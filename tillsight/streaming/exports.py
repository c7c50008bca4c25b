"""Ingest CSV exports as they arrive, deduplicating files by content hash."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.data_quality import deduplicate_files
from tillsight.operators.joins import join_lookup, semi_join
from tillsight.runtime import materialize, run_concurrently
from tillsight.sources import exports
from tillsight.sources.batch_tables import BatchTable, KeyedTable
from tillsight.streaming.base import StreamJob


class LandExportsJob(StreamJob):
    """Appends export lines once per content hash, under the file name of the earliest delivery."""

    name = "land_exports_stream"
    table = "export_files"
    arrival_time = "landed_at"

    @cached_property
    def originals(self) -> KeyedTable:
        schema = (
            "digest string, landed_at timestamp, file_name string, landed_in bigint"
        )
        return KeyedTable(self.workspace, "originals", schema, ["digest"])

    @cached_property
    def lines(self) -> BatchTable:
        return BatchTable(self.workspace, "lines", exports.LANDED_LINE_SCHEMA)

    @cached_property
    def rejects(self) -> BatchTable:
        return BatchTable(
            self.workspace, "export_rejects", exports.REJECTED_LINE_SCHEMA
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        files_df = batch_df.withColumns(
            {"digest": exports.content_digest(), "landed_in": F.lit(batch_id)}
        )
        existing_df = self.originals.read(before=batch_id)
        candidates_df = existing_df.unionByName(files_df.select(*existing_df.columns))
        new_originals_df = materialize(
            deduplicate_files(candidates_df, "landed_in").filter(
                F.col("landed_in") == batch_id
            )
        )
        to_ingest_df = semi_join(
            files_df, new_originals_df.select("digest", "landed_at", "file_name")
        )
        parsed_df = materialize(
            exports.parse_export_lines(exports.explode_file_lines(to_ingest_df))
        )
        run_concurrently(
            self.spark,
            lambda: self.lines.write(batch_id, exports.select_landed_lines(parsed_df)),
            lambda: self.rejects.write(
                batch_id, exports.select_rejected_lines(parsed_df)
            ),
        )
        self.originals.upsert(batch_id, new_originals_df)

    def result(self) -> DataFrame:
        # An earlier delivery that arrives out of order supersedes its already ingested duplicate.
        originals_df = self.originals.read().select(
            "file_name", F.col("landed_in").alias("batch")
        )
        return join_lookup(
            self.lines.read(), originals_df.distinct(), originals_df.columns
        ).drop("batch")


def stream_land_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest CSV exports as a stream, skipping duplicate files."""
    return LandExportsJob(spark, out_dir).backfill(data_dir)
