"""Row numbers and running totals over groups of any size.

A window function sends a whole group to one task, and one month can be a third of the data. To avoid
this skew, rows are range-partitioned on the full sort key. Each partition computes local results and
adds the total of the preceding partitions, read from a table with one row per partition and group.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensa.operators.lookup import Lookup
from propensa.session import materialize


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Number each group's rows 1..N. ``order_by`` should end with a column that breaks all ties.

    Requires one shuffle. Without ``by``, the result is already sorted by rank and can be written as
    ordered files without another sort.
    """
    # Range partition bounds are sampled, so materialize the sorted data before reading it twice.
    sorted_df = materialize(
        df.orderBy(*by, *order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    return with_global_row_number(
        sorted_df, "_slice", "_position", output_col, by
    ).drop("_slice", "_position")


def with_global_row_number(
    df: DataFrame,
    partition_col: str,
    position_col: str,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Number rows that are already split into ordered partitions, without shuffling them.

    Within each group and partition, ``position_col`` must increase in steps of one. Without ``by``,
    ``partition_col`` must contain Spark partition IDs.
    """
    partition_stats = df.groupBy(*by, partition_col).agg(
        F.count("*").alias("_size"), F.min(position_col).alias("_first")
    )
    if by:
        offset = sum_preceding("_size", by, partition_col) - F.col("_first")
        offset_lookup = Lookup(
            partition_stats.withColumn("_shift", offset), [*by, partition_col]
        )
        df_with_offset = offset_lookup.attach(df, "_shift")
    else:
        df_with_offset = df.withColumn(
            "_shift", _partition_offsets(partition_stats)[F.col(partition_col)]
        )
    return df_with_offset.withColumn(
        output_col, F.col(position_col) + F.col("_shift") + 1
    ).drop("_shift")


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total, including the current row, for each ``name: column`` in ``totals``.

    Also adds the group's grand total as ``<name>_overall``.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    subtotals = partitioned.groupBy(*by, "_slice").agg(
        *(F.sum(c).alias(name) for name, c in totals.items())
    )
    offsets = {name: sum_preceding(name, by, "_slice") for name in totals}
    offsets |= {
        f"{name}_overall": F.sum(name).over(Window.partitionBy(*by)) for name in totals
    }
    offsets_df = subtotals.select(
        *by, "_slice", *(expr.alias(name) for name, expr in offsets.items())
    )
    running_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        Lookup(offsets_df, [*by, "_slice"])
        .attach(partitioned, *offsets)
        .withColumns(
            {
                name: F.col(name) + F.sum(c).over(running_window)
                for name, c in totals.items()
            }
        )
        .drop("_slice")
    )


def get_top_n_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    Spark keeps only the top ``n`` rows of each input partition before the shuffle.
    """
    candidates = df if by else df.orderBy(*order_by).limit(n)
    ranked = candidates.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(F.col(output_col) <= n)


def sum_preceding(column: str, by: Sequence[str], order_by: str) -> Column:
    """Return a window sum over a group's preceding rows. Use only for groups of bounded size."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))


def _partition_offsets(partition_stats: DataFrame) -> Column:
    """Build a constant array of per-partition offsets that convert local positions to global ones."""
    stats_by_id = {
        partition_id: (size, first)
        for partition_id, size, first in partition_stats.collect()
    }
    dense_stats = [
        stats_by_id.get(i, (0, 0)) for i in range(max(stats_by_id, default=0) + 1)
    ]
    global_starts = accumulate((size for size, _ in dense_stats), initial=0)
    offsets = [start - first for start, (_, first) in zip(global_starts, dense_stats)]
    return F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")
