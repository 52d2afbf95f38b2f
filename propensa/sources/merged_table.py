"""Idempotent, crash-safe upserts into a partitioned Parquet table."""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType

from propensa.sources import files
from propensa.sources.tables import (
    collect_partition_summary,
    read_or_empty,
    overwrite_table,
)

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MergedTable:
    """A plain Parquet table at ``<folder>/table`` that supports upserts tracked by load ID.

    A load rewrites only the partitions for which it has rows. These are written once to a staging
    directory and then renamed into place; previous versions are archived under ``replaced``. An
    interrupted commit loses no data, since the next merge completes it. Loads that have already
    been applied are skipped. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, partition_by: str):
        self.spark = spark
        self.partition_by = partition_by
        self.path = f"{folder}/table"
        self._staging = f"{folder}/staging"
        self._receipts = f"{folder}/applied"
        self._replaced = f"{folder}/replaced"

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame before the first load."""
        return read_or_empty(self.spark, self.path, schema)

    def merge(
        self,
        load_id: str | int,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        range_key: str,
    ) -> None:
        """Rewrite affected partitions by applying ``merge_fn`` to their existing and new rows.

        Large partitions are split into files by ``range_key``, which should be nearly unique.
        """
        if not isinstance(updates_df.schema[self.partition_by].dataType, IntegralType):
            raise TypeError(
                f"The partition column {self.partition_by} must hold integers"
            )
        self._publish_staged()
        if files.exists(self.spark, self._receipt(load_id)):
            return
        merged_df = merge_fn(self._with_stored(updates_df)).repartitionByRange(
            self.partition_by, range_key
        )
        overwrite_table(merged_df, self._staging, self.partition_by)
        files.write_json(
            self.spark, f"{self._staging}/_load.json", {"load_id": load_id}
        )
        self._publish_staged()

    def _with_stored(self, updates_df: DataFrame) -> DataFrame:
        """Union updates with existing rows, listing and reading only the affected partitions."""
        partition_values = collect_partition_summary(
            updates_df.select(self.partition_by).distinct()
        )
        affected = {
            f"{self.partition_by}={_NULL_PARTITION if v is None else v}"
            for (v,) in partition_values
        }
        partition_names = [
            name for name in files.list_names(self.spark, self.path) if name in affected
        ]
        if not partition_names:
            return updates_df
        paths = [f"{self.path}/{name}" for name in partition_names]
        stored_df = self.spark.read.options(
            basePath=self.path, mergeSchema=True
        ).parquet(*paths)
        return updates_df.unionByName(stored_df, allowMissingColumns=True)

    def _publish_staged(self) -> None:
        manifest = files.read_json(self.spark, f"{self._staging}/_load.json")
        if manifest is None or files.exists(
            self.spark, self._receipt(manifest["load_id"])
        ):
            return
        archive_path = f"{self._replaced}/{_load_name(manifest['load_id'])}"
        for name in files.list_names(self.spark, self._staging):
            if name.startswith(f"{self.partition_by}="):
                paths = (
                    f"{folder}/{name}"
                    for folder in (self._staging, self.path, archive_path)
                )
                files.promote_staged_folder(self.spark, *paths)
        files.write_text(self.spark, self._receipt(manifest["load_id"]))

    def _receipt(self, load_id: str | int) -> str:
        return f"{self._receipts}/{_load_name(load_id)}"


def _load_name(load_id: str | int) -> str:
    return f"load-{quote(str(load_id), safe='')}"
