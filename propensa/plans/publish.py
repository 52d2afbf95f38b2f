"""Publish monthly rankings: replicas for the sales channels, and the ranking history."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.operators.ranking import (
    GROUP,
    TLV,
    rank_customers,
    to_replica,
    with_contact_order,
    with_lifetime_value,
)
from propensa.session import computed_once, map_concurrently
from propensa.settings import Preparation
from propensa.sources import files
from propensa.sources.delimited import replica_path, write_replica
from propensa.sources.tables import (
    collect_partition_summary,
    read_or_empty,
    overwrite_partitions,
)

logger = logging.getLogger(__name__)


def publish_month(
    scored: DataFrame,
    month: int,
    destinations: Sequence[str],
    model_label: str,
    run_time: datetime,
    tie_break: str = "score_id",
) -> None:
    """Rank one month's scores and overwrite its replica. Other months and labels are unchanged.

    If the feed has no rows for the month, existing replicas are preserved and destinations without
    one get an empty replica. The feed is scanned once.
    """
    selected = scored.select(tie_break, *Preparation.business_columns, "prob")
    spark = scored.sparkSession
    month_df = selected.filter(F.col("p_codmes") == month)
    already_published = [
        d
        for d in destinations
        if files.exists(spark, replica_path(d, model_label, month))
    ]
    with _cache_with_lifetime_value(month_df) as tlv_df:
        if already_published and tlv_df.isEmpty():
            logger.warning(
                "The month %d has no rows; its earlier replica stays as it is", month
            )
            destinations = [
                folder for folder in destinations if folder not in already_published
            ]
        replica = to_replica(rank_customers(month_df), model_label, run_time, tie_break)
    write_replica(replica, destinations, model_label, month)


def publish_all_months(
    scored: DataFrame,
    destinations: Sequence[str],
    model_label: str,
    run_time: datetime,
    tie_break: str = "score_id",
) -> None:
    """Publish one replica per month, scanning the feed only once."""
    selected = scored.select(tie_break, *Preparation.business_columns, "prob")
    with ranked_months(selected) as months:

        def write_month(month: int) -> None:
            replica = to_replica(months[month], model_label, run_time, tie_break)
            write_replica(replica, destinations, model_label, month)

        map_concurrently(scored.sparkSession, write_month, months, limit=8)


@contextmanager
def ranked_months(scored: DataFrame) -> Iterator[dict[int, DataFrame]]:
    """Yield a separately ranked DataFrame per month, each reading only its own partition."""
    spark = scored.sparkSession
    month = F.col("p_codmes")
    dated_scores = scored.filter(month.isNotNull())
    with files.scratch_folder(spark, "months") as temp_folder:
        path = f"{temp_folder}/ranked"
        with _cache_with_lifetime_value(dated_scores) as tlv_df:
            ranked = rank_customers(dated_scores, ["p_codmes"])
            months = collect_partition_summary(tlv_df.select(month).distinct())
            ranked.hint("rebalance", month).write.parquet(path, partitionBy="p_codmes")
        partitioned_df = spark.read.schema(ranked.schema).parquet(path)
        yield {
            month_code: partitioned_df.filter(month == month_code)
            for (month_code,) in months
        }


def backfill_ranks(
    scored: DataFrame,
    folder: str,
    tie_break: str = "score_id",
    months_per_job: int = 24,
) -> DataFrame:
    """Rank each month independently into the table ``<folder>/ranks``, and return that table.

    Months are processed in batches of ``months_per_job`` and then marked complete. A restart, or a
    later call with more history or late-arriving scores, ranks only incomplete or changed months.
    """
    spark = scored.sparkSession
    path = f"{folder}/ranks"
    marker_folder = f"{folder}/finished"
    fingerprints = _compute_month_fingerprints(scored, tie_break)
    pending = [
        month
        for month, fingerprint in fingerprints.items()
        if files.read_json(spark, f"{marker_folder}/{month}.json") != fingerprint
    ]
    for start in range(0, len(pending), months_per_job):
        months = pending[start : start + months_per_job]
        ranked = rank_customers(
            scored.filter(F.col("p_codmes").isin(months)), ["p_codmes"]
        )
        selected = ranked.select(tie_break, "p_codmes", "key_value", TLV, GROUP)
        overwrite_partitions(
            with_contact_order(selected, tie_break, ["p_codmes"]), path, "p_codmes"
        )
        for month in months:
            files.write_json(
                spark, f"{marker_folder}/{month}.json", fingerprints[month]
            )
        logger.info("Ranked the months %d to %d", months[0], months[-1])
    columns = f"p_codmes int, key_value string, {TLV} double, {GROUP} int, orden bigint"
    return read_or_empty(spark, path, f"{tie_break} bigint, {columns}")


def _cache_with_lifetime_value(scored: DataFrame) -> AbstractContextManager[DataFrame]:
    """Add the TLV column and cache the result for the duration of a ``with`` block.

    ``rank_customers(scored)`` builds on the same logical plan, so its scans reuse this cache.
    """
    return computed_once(with_lifetime_value(scored))


def _compute_month_fingerprints(
    scored: DataFrame, tie_break: str
) -> dict[int, dict[str, int]]:
    """Return each month's row count and a hash of all the values its ranking depends on."""
    columns = (tie_break, *Preparation.business_columns, "prob")
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    fingerprint = F.struct(
        F.count("*").alias("n_rows"), F.bit_xor(row_hash).alias("hash")
    )
    months = (
        scored.filter(F.col("p_codmes").isNotNull())
        .groupBy("p_codmes")
        .agg(fingerprint)
    )
    return {month: row.asDict() for month, row in collect_partition_summary(months)}
