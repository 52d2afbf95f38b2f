"""Campaign configuration, with defaults matching the values the business currently uses."""

from __future__ import annotations

import dataclasses
import hashlib
import json
import posixpath
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path, PurePosixPath
from typing import Any

# Supported model families, in tie-breaking order.
MODEL_FAMILIES = ("xgb", "lgbm", "catb")


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class Preparation:
    """Column roles and data cleaning options.

    Every numeric or boolean column not listed here is treated as a feature.
    """

    label: str = "target"
    business_columns: tuple[str, ...] = (
        "p_codmes",
        "key_value",
        "grp_campecs06m",
        "prob_value",
        "monto",
    )
    bookkeeping_columns: tuple[str, ...] = ("row_id", "loaded_at", "n_versions")
    missing_tokens: tuple[str, ...] = ("", "null", "None")
    max_missing_pct: float = 80
    fill_value: float = -9999999.0
    decimals: int = 4

    @property
    def required_columns(self) -> tuple[str, ...]:
        return (self.label, *self.business_columns)


@dataclass(frozen=True)
class Sampling:
    """Settings for the train, early-stopping holdout, test and validation splits."""

    validation_month: int = 201912
    test_share: float = 0.30
    holdout_share: float = 0.15
    folds: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        _require(0 < self.test_share < 1, "test_share must lie between 0 and 1")
        _require(0 < self.holdout_share < 1, "holdout_share must lie between 0 and 1")
        _require(self.folds >= 2, "folds must be at least 2")


@dataclass(frozen=True)
class Training:
    """Hyperparameter search budget and the overfitting threshold for champion selection.

    Each family runs ``trials`` trials. The first ``random_trials`` are sampled at random; the rest
    are proposed from previous results in batches of ``trials_per_wave``.

    Trees are trained in blocks of ``block_rounds``. Smaller blocks are slower, but stop earlier and
    fit more trees against the regularised model. Each block discretises a feature into at most
    ``max_bins`` bins.
    """

    families: tuple[str, ...] = MODEL_FAMILIES
    trials: int = 30
    random_trials: int = 10
    trials_per_wave: int = 5
    max_rounds: int = 2000
    patience: int = 50
    max_decay_pct: float = 10.0
    block_rounds: int = 10
    max_bins: int = 64

    def __post_init__(self) -> None:
        _require(bool(self.families), "families must not be empty")
        for family in self.families:
            _require(family in MODEL_FAMILIES, f"Unknown model family: {family!r}")
        for name in (
            "trials",
            "random_trials",
            "trials_per_wave",
            "max_rounds",
            "patience",
        ):
            _require(getattr(self, name) >= 1, f"{name} must be at least 1")
        _require(self.block_rounds >= 1, "block_rounds must be at least 1")
        _require(self.max_bins >= 2, "max_bins must be at least 2")


@dataclass(frozen=True)
class Export:
    """Model label and destinations for publishing the monthly ranking.

    With ``strict_edges``, a run fails when tied values produce duplicate bucket edges.
    """

    model_label: str = "EC_OMNICANAL"
    destinations: tuple[str, ...] = (
        "replica/s3",
        "replica/athena",
        "replica/onpremise",
    )
    strict_edges: bool = False


@dataclass(frozen=True)
class Tracking:
    """Experiment tracking settings."""

    enabled: bool = True
    experiment: str = "cross_sell"


@dataclass(frozen=True)
class Paths:
    """Output paths. Relative paths are resolved against ``Settings.output_root``."""

    models: str = "models"
    monitoring: str = "monitoring"
    scored: str = "scored.csv"
    reports: str = "reports"
    run_log: str = "run_log"
    artifacts: str = "artifacts"
    work: str = "work"


@dataclass(frozen=True)
class Settings:
    """Top-level campaign settings. Paths may use any Hadoop-compatible file system.

    ``multi_line_csv`` must be set if a CSV input has newlines inside quoted fields.
    """

    input_path: str
    output_root: str
    multi_line_csv: bool = False
    preparation: Preparation = Preparation()
    sampling: Sampling = Sampling()
    training: Training = Training()
    export: Export = Export()
    tracking: Tracking = Tracking()
    paths: Paths = Paths()

    def __post_init__(self) -> None:
        outputs = dataclasses.asdict(self.paths)
        scored_path = posixpath.normpath(self.locate(outputs.pop("scored")))
        for protected_path in (
            self.input_path,
            *map(self.locate, outputs.values()),
            *self.destinations,
        ):
            is_inside = PurePosixPath(
                posixpath.normpath(protected_path)
            ).is_relative_to(scored_path)
            _require(
                not is_inside,
                f"Every run replaces the scored table, and {protected_path} lies in it",
            )

    def locate(self, path: str) -> str:
        """Resolve one of the configured output paths."""
        is_absolute = path.startswith("/") or ":/" in path
        return path if is_absolute else f"{self.output_root.rstrip('/')}/{path}"

    @property
    def destinations(self) -> list[str]:
        return [self.locate(path) for path in self.export.destinations]


def read_settings(path: str | Path) -> Settings:
    """Read a TOML file with one table per section. Unknown keys raise ``ValueError``."""
    return _from_mapping(
        Settings, tomllib.loads(Path(path).read_text(encoding="utf-8"))
    )


def fingerprint(*parts: Any) -> str:
    """Return a 32-character hex digest of the given settings or values."""
    payload = [
        dataclasses.asdict(p) if dataclasses.is_dataclass(p) else p for p in parts
    ]
    return hashlib.sha256(
        json.dumps(payload, sort_keys=True, default=str).encode()
    ).hexdigest()[:32]


def _from_mapping(settings_cls: type, values: Mapping[str, Any]) -> Any:
    defaults = {field.name: field.default for field in dataclasses.fields(settings_cls)}
    kwargs = {}
    for name, value in values.items():
        _require(
            name in defaults,
            f"Unknown setting in {settings_cls.__name__.lower()}: {name}",
        )
        if dataclasses.is_dataclass(defaults[name]):
            value = _from_mapping(type(defaults[name]), value)
        kwargs[name] = tuple(value) if isinstance(value, list) else value
    return settings_cls(**kwargs)
