"""DataFrame, Arrow UDF, join and shuffle utilities shared by the document operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from propensa.functions.cleaning import as_column
from propensa.llm.arrays import (
    iter_block_slices,
    run_start_mask,
    unflatten_bytes,
    lists_from_offsets,
    flatten_bytes,
)
from propensa.session import new_workspace_path

# Bytes of text a task processes at a time. Intermediate arrays use about 20 times as much memory.
BLOCK_BYTES = 4 * 1024**2

# Bytes of records a task buffers before grouping them by bucket.
POOL_BYTES = 12 * 1024**2

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterator[pa.RecordBatch]


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Let a local session's Python workers import this package, even if it is not installed.

    On a cluster, distribute the package to workers as usual, for example with ``--py-files``.
    """
    context = spark.sparkContext
    root = str(Path(__file__).parents[2])
    paths = context.environment.get("PYTHONPATH", "").split(os.pathsep)
    if context.master.partition("[")[0] == "local" and root not in paths:
        context.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*paths, root])
        )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that distinguishes texts with duplicate or missing ids."""
    doc_id = as_column(id_col).cast("long")
    return F.struct(
        doc_id.alias("doc_id"), F.hash(as_column(text_col)).alias("variant")
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, evaluating the struct only once."""
    name = unique_column_name(df, "result")
    struct_df = df.withColumn(name, struct)
    fields = struct_df.schema[name].dataType.names
    return struct_df.withColumns({field: F.col(name)[field] for field in fields}).drop(
        name
    )


def apply_block_udf(
    func: Callable[[pa.Array], Sequence],
    values: Column,
    schema: str,
    size: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to each block of texts or lists and return its outputs as a struct column."""
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_block_slices(batch, size):
                results = zip(func(batch[block]), fields, strict=True)
                columns = [pa.array(result, field.type) for result, field in results]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(values)


def stored(
    df: DataFrame, prefix: str, folder: str | None = None, compression: str = "zstd"
) -> DataFrame:
    """Checkpoint ``df`` to Parquet, let Spark clean up its shuffle files, and read it back.

    The files are written under ``folder``, which defaults to the shared workspace.
    """
    spark = df.sparkSession
    path = (
        f"{folder}/{prefix}-{uuid.uuid4().hex}"
        if folder
        else new_workspace_path(spark, prefix)
    )
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def write_bucketed_table(
    dfs: Sequence[DataFrame], key: str, n_buckets: int, folder: str
) -> DataFrame:
    """Append each DataFrame to one bucketed table that can be joined on ``key`` with no shuffle."""
    spark = dfs[0].sparkSession
    name = f"by_{key}_{uuid.uuid4().hex}"
    options = {"path": f"{folder}/{name}", "compression": "zstd"}
    try:
        with _shuffle_cleanup_enabled(spark):
            for df in dfs:
                df.write.bucketBy(n_buckets, key).saveAsTable(
                    name, "parquet", "append", **options
                )
        return spark.table(name)
    finally:
        # The table is external, so dropping it only removes the catalog entry.
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def merge_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join so that neither side is broadcast.

    Spark estimates table size from compressed files. Millions of ids or words can fall under the
    broadcast threshold, yet take hundreds of megabytes as a hash table.
    """
    return left.join(right.hint("merge"), key, how)


def merge_join_texts(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an exact inner or left sort-merge join on a text key, sorting by the key's hash."""
    right_alias = unique_column_name(left, unique_column_name(right, key))
    left_key = F.col(key)
    right_key = F.col(right_alias)
    # Sorting by one number is much faster. Using == on the texts would add them to the sort key.
    condition = (F.xxhash64(left_key) == F.xxhash64(right_key)) & left_key.between(
        right_key, right_key
    )
    return left.join(
        right.withColumnRenamed(key, right_alias).hint("merge"), condition, how
    ).drop(right_alias)


def bucket_batch_schema(record_schema: str) -> str:
    """Return the bucket batch schema for a record schema given as ``"name type, name type"``."""
    fields = (field.split() for field in record_schema.split(","))
    return ", ".join(
        ["bucket long", *(f"{name} array<{dtype}>" for name, dtype in fields)]
    )


def to_bucket_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack records into one row of arrays per ``bucket`` to avoid high per-row overhead.

    Small batches are buffered first, so the row count scales with the bytes a task shuffles.
    """
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += batch.nbytes
        if size >= POOL_BYTES:
            yield _group_by_bucket(pa.concat_batches(buffer))
            buffer, size = [], 0
    if buffer:
        yield _group_by_bucket(pa.concat_batches(buffer))


def serialized_batch_schema(fields: Iterable[str]) -> str:
    """Return the schema of bucket batches serialized by ``sealed``, given their field names."""
    return bucket_batch_schema(", ".join(f"{name} binary" for name in fields))


def sealed(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Serialize each numeric array in a bucket batch to one binary value Spark can bulk-copy."""

    def serialize(lists: pa.ListArray) -> pa.ListArray:
        values = lists.values.to_numpy()
        offsets = lists.offsets.to_numpy().astype(np.int64)
        blobs = unflatten_bytes(values, offsets * values.itemsize).cast(pa.binary())
        return lists_from_offsets(blobs, np.arange(len(offsets)))

    buckets, *fields = batch.columns
    return pa.record_batch([buckets, *map(serialize, fields)], batch.schema.names)


def deserialize_bucket(bucket: Batches, fields: Mapping[str, type]) -> list[np.ndarray]:
    """Deserialize a bucket's ``sealed`` batches to one array per field, given its NumPy dtype."""
    records = pa.concat_batches(list(bucket))
    return [
        flatten_bytes(records[name])[0].view(dtype) for name, dtype in fields.items()
    ]


def with_bucket(records: pa.RecordBatch, buckets: np.ndarray) -> pa.RecordBatch:
    """Append a ``bucket`` column holding each record's target bucket."""
    return records.append_column("bucket", pa.array(buckets, pa.int64()))


def map_buckets(
    df: DataFrame, func: Callable[[Iterator[Batches]], Batches], schema: str
) -> DataFrame:
    """Repartition by bucket and pass each partition to ``func``, one batch iterator per bucket."""

    def unpack_batches(batches):
        for batch in batches:
            buckets, lists = batch["bucket"].to_numpy(), batch.drop_columns("bucket")
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(buckets)), len(buckets)]
            ):
                columns = [column[start:end].flatten() for column in lists.columns]
                yield buckets[start], pa.record_batch(columns, lists.schema.names)

    def apply(batches):
        buckets = groupby(unpack_batches(batches), itemgetter(0))
        return func(map(itemgetter(1), group) for _, group in buckets)

    return (
        df.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(apply, schema)
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _group_by_bucket(batch: pa.RecordBatch) -> pa.RecordBatch:
    buckets = batch["bucket"].to_numpy()
    records = batch.drop_columns("bucket")
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_start_mask(buckets[order]))
    offsets = np.append(starts, len(order))
    lists = [
        lists_from_offsets(column, offsets) for column in records.take(order).columns
    ]
    return pa.record_batch(
        [buckets[order[starts]], *lists], ["bucket", *records.schema.names]
    )
