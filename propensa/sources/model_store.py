"""Model persistence: one timestamped directory per model, with a tree table and metadata file."""

from __future__ import annotations

import platform
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import replace
from datetime import datetime
from typing import Any
from urllib.parse import quote

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from propensa import __version__
from propensa.models.trees import TreeModel, load_latest_models, to_table
from propensa.operators.run_files import METADATA_SUFFIX
from propensa.session import create_small_dataframe
from propensa.sources import files
from propensa.sources.tables import SCHEMAS


class ModelStore:
    """A directory of saved models. Saving a new model never modifies an earlier one.

    The metadata file is written last as a commit marker. Directories without valid metadata are
    treated as interrupted saves and skipped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def save(
        self,
        model: TreeModel,
        saved_at: datetime,
        performance: Mapping[str, float | None],
        tuned_params: Mapping[str, float],
        fixed_params: Mapping[str, float],
        run_id: str | None = None,
    ) -> str:
        """Save a model and return its directory. A retry with the same ``run_id`` reuses it."""
        name = f"{saved_at:%Y-%m-%d_%H-%M-%S}_{(run_id or uuid.uuid4().hex)[:8]}"
        # The model catalog depends on these field names.
        metadata = {
            "timestamp": f"{saved_at:%Y-%m-%d %H:%M:%S}",
            "performance": dict(performance),
            "tuned_hyperparameters": dict(tuned_params),
            "all_hyperparameters": {**tuned_params, **fixed_params},
            "library_versions": {
                "propensa": __version__,
                "spark": self.spark.version,
                "numpy": np.__version__,
                "python": platform.python_version(),
            },
        }
        return self._write(f"{self.folder}/{name}", replace(model, name=name), metadata)

    def adopt(self, model: TreeModel) -> str:
        """Import an externally trained model under its existing name and return its directory."""
        return self._write(
            f"{self.folder}/{quote(model.name, safe='')}_adopted", model, {}
        )

    def newest(self) -> TreeModel | None:
        """Load the latest saved model, or return ``None`` if there is none."""
        folder = next(self.folders(), None)
        return load_model(self.spark, folder) if folder else None

    def folders(self) -> Iterator[str]:
        """Yield the directories of fully saved models, newest first."""
        for name in reversed(files.list_names(self.spark, self.folder)):
            if read_metadata(self.spark, f"{self.folder}/{name}") is not None:
                yield f"{self.folder}/{name}"

    def trees(self) -> DataFrame:
        """Read the trees of all saved models into one DataFrame for comparison."""
        paths = [f"{folder}/trees" for folder in self.folders()]
        if not paths:
            return create_small_dataframe(self.spark, [], SCHEMAS["model_trees"])
        return _read_trees(self.spark, *paths)

    def _write(
        self, folder: str, model: TreeModel, extra_metadata: Mapping[str, Any]
    ) -> str:
        # Models are small by construction, and a single file loads fastest.
        to_table(self.spark, model).coalesce(1).write.parquet(
            f"{folder}/trees", mode="overwrite"
        )
        metadata = {
            "ml_name": model.family,
            "features": list(model.features),
            **extra_metadata,
        }
        files.write_json(
            self.spark, f"{folder}/{model.family}{METADATA_SUFFIX}", metadata
        )
        return folder


def load_model(spark: SparkSession, folder: str) -> TreeModel:
    """Load the model saved in ``folder``."""
    metadata = read_metadata(spark, folder)
    if metadata is None:
        raise FileNotFoundError(f"There is no completely saved model in {folder}")
    (model,) = load_latest_models(_read_trees(spark, f"{folder}/trees"))
    return replace(model, features=tuple(metadata["features"]))


def read_metadata(spark: SparkSession, folder: str) -> dict[str, Any] | None:
    """Read the model metadata in ``folder``, or return ``None`` if it is missing or malformed."""
    names = [
        name
        for name in files.list_names(spark, folder)
        if name.endswith(METADATA_SUFFIX)
    ]
    return files.read_json(spark, f"{folder}/{names[0]}") if names else None


def _read_trees(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["model_trees"]).parquet(*paths)
