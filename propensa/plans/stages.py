"""Stage completion markers that let an interrupted job resume where it left off."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from propensa.sources import files

logger = logging.getLogger(__name__)


class StageRunner:
    """Run stages, skipping completed ones. Each must be safe to retry until it is marked complete.

    ``on_start`` is called with the name of each stage just before it runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        on_start: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.on_start = on_start

    def once(
        self, name: str, run_stage: Callable[[], dict[str, Any] | None]
    ) -> dict[str, Any]:
        """Run the stage unless it is already complete, and return its small JSON result."""
        marker_path = f"{self.folder}/{name}.json"
        result = files.read_json(self.spark, marker_path)
        if result is None:
            logger.info("Stage %s starts", name)
            if self.on_start:
                self.on_start(name)
            result = run_stage() or {}
            files.write_json(self.spark, marker_path, result)
        else:
            logger.info("Stage %s is already finished", name)
        return result

    def table(self, name: str, build_table: Callable[[], DataFrame]) -> DataFrame:
        """Build and write a table unless its stage is already complete, then read it back."""
        path = f"{self.folder}/{name}"

        def write_table() -> dict[str, Any]:
            df = build_table()
            df.write.parquet(path, mode="overwrite")
            return df.schema.jsonValue()

        return self.spark.read.schema(
            StructType.fromJson(self.once(name, write_table))
        ).parquet(path)
