"""Readers and writers for a campaign's delimited outputs: the scored table and the replica.

Each is a directory of part files with headers, read only if it has a ``_SUCCESS`` marker.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from propensa.functions.cleaning import as_column
from propensa.session import map_concurrently, create_small_dataframe
from propensa.settings import Preparation
from propensa.sources import files

# Scored table column order: ID, default business columns, extra business columns, results.
_DEFAULT_BUSINESS_SCHEMA = "p_codmes int, key_value string, grp_campecs06m string, prob_value double, monto double"
_RESULT_SCHEMA = (
    "prob double, prob_frescura double, puntuacion_tlv double, grupo_ejec_tlv int"
)

# The columns of the replica, in file order.
REPLICA_SCHEMA = """
    codmes string, tipdoc string, coddoc string, puntuacion double, modelo string,
    fec_replica string, grupo_ejec int, score double, orden bigint,
    variable1 string, variable2 double, variable3 double"""

# RFC 4180 quoting, with whitespace preserved and newlines allowed in quoted fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so each must be small enough for one task to read.
MAX_ROWS_PER_FILE = 2_000_000

# Represents an unquoted empty field on read, so that "" stays an empty string instead of null.
_NULL_SENTINEL = "\ufdd0"


class IncompleteOutputError(RuntimeError):
    """Raised when an output is missing or the job that wrote it did not finish."""


def to_scored_table(
    ranked_df: DataFrame, id_column: str, business_columns: Sequence[str] = ()
) -> DataFrame:
    """Project ranked rows to the scored table schema, including all ``business_columns``."""
    extra_columns = map(as_column, _extra_business_columns(business_columns))
    base_columns = _cast_to_schema(f"{id_column} bigint, {_DEFAULT_BUSINESS_SCHEMA}")
    return ranked_df.select(
        *base_columns, *extra_columns, *_cast_to_schema(_RESULT_SCHEMA)
    )


def write_scored(
    ranked_df: DataFrame,
    path: str,
    id_column: str,
    business_columns: Sequence[str] = (),
) -> None:
    """Overwrite the scored table, writing nulls as empty fields and empty strings as ``""``."""
    _write(to_scored_table(ranked_df, id_column, business_columns), path)


def read_scored(
    spark: SparkSession, path: str, id_column: str, business_columns: Sequence[str] = ()
) -> DataFrame:
    """Read the scored table, with extra business columns as strings; empty if incomplete."""
    base_schema = StructType.fromDDL(f"{id_column} bigint, {_DEFAULT_BUSINESS_SCHEMA}")
    extra_fields = (
        StructField(name, StringType())
        for name in _extra_business_columns(business_columns)
    )
    schema = StructType(
        [*base_schema, *extra_fields, *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    if not files.is_complete(spark, path):
        return create_small_dataframe(spark, [], schema)
    return _read(spark, [path], schema, nullValue=_NULL_SENTINEL)


def replica_path(destination: str, model_label: str, month: int) -> str:
    """Return the replica path for a model label and month under ``destination``."""
    if not re.fullmatch(r"[\w .-]+", model_label):
        raise ValueError(
            f"The model label {model_label!r} cannot be part of a file name"
        )
    return f"{destination.rstrip('/')}/replica_{model_label}_{int(month)}.txt"


def write_replica(
    replica_df: DataFrame, destinations: Sequence[str], model_label: str, month: int
) -> None:
    """Write rows already sorted in contact order to every destination as pipe-delimited files.

    Only this label and month are replaced. Reading part files in name order preserves row order.
    All copies are fully staged before any is promoted, so a failed write leaves the live replicas
    unchanged. The previous version is archived under the destination's ``_earlier`` directory.
    """
    spark = replica_df.sparkSession
    output_df = replica_df.select(_cast_to_schema(REPLICA_SCHEMA))
    folders = dict.fromkeys(folder.rstrip("/") for folder in destinations)
    version = f"{datetime.now():%Y-%m-%d_%H-%M-%S}_{uuid.uuid4().hex[:8]}"

    def versioned_path(folder: str, state: str) -> str:
        return f"{replica_path(f'{folder}/_{state}', model_label, month)}.{version}"

    def write_staged_copy(folder: str) -> None:
        _write(output_df, versioned_path(folder, "incoming"), sep="|", emptyValue="")

    map_concurrently(spark, write_staged_copy, folders)
    for folder in folders:
        live_path = replica_path(folder, model_label, month)
        files.promote_staged_folder(
            spark,
            versioned_path(folder, "incoming"),
            live_path,
            versioned_path(folder, "earlier"),
        )


def read_replica(
    spark: SparkSession, destination: str, model_label: str, month: int
) -> DataFrame:
    """Read one replica with empty fields as null. Raise ``IncompleteOutputError`` if incomplete."""
    return read_replicas(spark, [replica_path(destination, model_label, month)])


def read_all_replicas(spark: SparkSession, destination: str) -> DataFrame:
    """Read the replicas for all model labels and months in one destination."""
    names = [
        n
        for n in files.list_names(spark, destination)
        if re.fullmatch(r"replica_.+\.txt", n)
    ]
    if not names:
        return create_small_dataframe(spark, [], REPLICA_SCHEMA)
    return read_replicas(spark, [f"{destination}/{name}" for name in names])


def read_replicas(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the current or archived replicas at ``paths`` into one DataFrame."""
    for path in paths:
        if not files.is_complete(spark, path):
            raise IncompleteOutputError(f"There is no complete replica at {path}")
    return _read(spark, paths, REPLICA_SCHEMA, sep="|")


def _extra_business_columns(business_columns: Sequence[str]) -> list[str]:
    return [
        name for name in business_columns if name not in Preparation.business_columns
    ]


def _cast_to_schema(schema: str) -> list[Column]:
    return [
        F.col(field.name).cast(field.dataType) for field in StructType.fromDDL(schema)
    ]


def _write(df: DataFrame, path: str, **options: str) -> None:
    writer = df.write.options(
        maxRecordsPerFile=MAX_ROWS_PER_FILE, **_CSV_OPTIONS, **options
    )
    writer.mode("overwrite").csv(path)


def _read(
    spark: SparkSession, paths: list[str], schema: StructType | str, **options: str
) -> DataFrame:
    reader = spark.read.options(
        mode="FAILFAST", enforceSchema=False, **_CSV_OPTIONS, **options
    )
    return reader.schema(schema).csv(paths)
