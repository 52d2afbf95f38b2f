"""Joins between a lookup table with one row per key and large DataFrames with possible key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from propensa.functions.cleaning import as_column
from propensa.session import materialize

MAX_BROADCAST_ROWS = 50_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# A key is hot if it alone would fill a shuffle partition. Its rows are salted into buckets smaller
# than a partition, because hashing assigns several buckets to some partitions and none to others.
MAX_HOT_KEYS = 100
SALTS_PER_TASK = 8

# Maximum number of partial sketches merged by a single task.
MAX_PARTIAL_SKETCHES = 8192


class Lookup:
    """A per-key lookup table that is computed once and can be joined to multiple large DataFrames.

    The table is checkpointed and sized, then broadcast if small enough or joined with salted keys
    otherwise. Without keys it has at most one row, whose values are added as literals. In all cases
    it is materialized, so a retried task sees the same values, even if they came from a sketch.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str] = ()):
        self.keys = list(keys)
        checkpointed, n_rows, n_bytes = _checkpoint_with_stats(table)
        if not keys and n_rows > 1:
            raise ValueError("A lookup without keys must not have more than one row")
        self._is_small = n_rows <= MAX_BROADCAST_ROWS and n_bytes <= MAX_BROADCAST_BYTES
        self.table = checkpointed.coalesce(1) if self._is_small else checkpointed
        self._constants = self.table.first().asDict() if n_rows and not keys else {}

    def attach(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add lookup ``columns`` to ``df`` with a null-safe left join. Unmatched rows get nulls."""
        if not self.keys:
            constants = self._constants
            schema = self.table.schema
            return df.withColumns(
                {
                    name: F.lit(constants.get(name)).cast(schema[name].dataType)
                    for name in columns
                }
            )
        lookup_df = self.table.select(*self.keys, *columns)
        if self._is_small:
            return _left_join(df, F.broadcast(lookup_df), self.keys)
        return salted_left_join(df, lookup_df, self.keys)

    def largest(self, column: str) -> float:
        """Return the maximum of a numeric column, or 0 if the table is empty."""
        return self.table.agg(F.max(column)).first()[0] or 0


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join two large DataFrames, salting the join keys that are skewed in ``df``.

    Each hot key is spread across tasks in proportion to its share of the rows. Only the hot keys'
    rows in ``lookup_df`` are replicated. Falls back to a plain join if there are no hot keys.
    """
    salt_counts = _get_hot_key_salt_counts(df, keys)
    if not salt_counts:
        return _left_join(df, lookup_df, keys)
    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    n_salts = F.coalesce(salt_count_map[F.xxhash64(*keys)], F.lit(1))
    # Salting by input partition also spreads out exact duplicate rows.
    salt_col = _unique_column_name("_salt", df, lookup_df)
    salted = df.withColumn(salt_col, F.spark_partition_id() % n_salts)
    type_aligned = lookup_df.withColumns(
        {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
    )
    replicated = type_aligned.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return _left_join(salted, replicated, [*keys, salt_col]).drop(salt_col)


def _get_hot_key_salt_counts(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to its salt count, using a fixed-size sketch and one scan of the keys."""
    top_k_expr = F.expr(f"approx_top_k(key, {MAX_HOT_KEYS}, {100 * MAX_HOT_KEYS})")
    key_hashes = df.select(F.xxhash64(*keys).alias("key")).coalesce(
        MAX_PARTIAL_SKETCHES
    )
    n_rows, top_keys = key_hashes.agg(F.count("*"), top_k_expr).first()
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_counts = {
        key: SALTS_PER_TASK * n_partitions * count // n_rows for key, count in top_keys
    }
    return {key: n for key, n in salt_counts.items() if n >= SALTS_PER_TASK}


def _left_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    key_aliases = {
        key: _unique_column_name(f"_lookup_{key}", df, lookup_df) for key in keys
    }
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, "left"
    ).drop(*key_aliases.values())


def _unique_column_name(name: str, *dfs: DataFrame) -> str:
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def _checkpoint_with_stats(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Checkpoint ``df``, collecting its row count and estimated size in bytes in the same pass."""
    observation = Observation()
    row_bytes = sum(
        _estimate_bytes(as_column(field.name), field.dataType) for field in df.schema
    )
    observed = df.observe(
        observation, F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
    )
    return materialize(observed), observation.get["rows"], observation.get["bytes"] or 0


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the number of bytes a value occupies in a row."""
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, MapType):
        payload_bytes = _estimate_bytes(F.map_keys(value), ArrayType(data_type.keyType))
        payload_bytes += _estimate_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    elif isinstance(data_type, ArrayType):
        zero = F.lit(0).cast("long")
        payload_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, data_type.elementType)
        )
    else:
        payload_bytes = F.lit(0)
    return F.coalesce(payload_bytes, F.lit(0)).cast("long") + 8
