"""Streaming upserts that keep the latest row per key despite duplicates, updates and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from propensa.functions.cleaning import finite
from propensa.operators import runs
from propensa.operators.versions import keep_latest
from propensa.session import create_small_dataframe
from propensa.sources import files
from propensa.sources.merged_table import MergedTable
from propensa.sources.tables import SCHEMAS, read_or_empty
from propensa.streaming.job import StreamJob


class LatestScoresJob(StreamJob):
    """Upserts the latest valid score per customer row. Late data never overwrites a newer score.

    Row ids follow delivery order, so a micro-batch usually covers only a few id ranges. The table
    is partitioned by id range, and each batch rewrites only the affected partitions.
    """

    ROW_IDS_PER_STRETCH = 2**24
    BUCKETS = 4096

    def result(self) -> DataFrame:
        """Return one row per ``row_id``; ``n_scores`` counts its valid scores."""
        schema = """row_id bigint, score_id bigint, p_codmes int, key_value string, prob double,
            scored_at timestamp_ntz, n_scores bigint"""
        table = MergedTable(self.spark, self.folder, "bucket")
        return table.read(f"{schema}, bucket int").drop("bucket")

    def quarantine(self) -> DataFrame:
        """Return the rows quarantined for a null or non-finite score, with their batch id."""
        schema = f"{SCHEMAS['scored_rows']}, batch_id bigint"
        return read_or_empty(self.spark, f"{self.folder}/quarantine", schema)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._upsert)

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = batch_df.filter(finite("prob").isNull())
        invalid_df.write.parquet(
            f"{self.folder}/quarantine/batch_id={batch_id}", mode="overwrite"
        )
        range_index = F.floor(F.col("row_id") / self.ROW_IDS_PER_STRETCH)
        valid_df = batch_df.filter(finite("prob").isNotNull()).select(
            "row_id",
            "score_id",
            "p_codmes",
            "key_value",
            "prob",
            "scored_at",
            F.lit(1).cast("bigint").alias("n_scores"),
            F.pmod(range_index, F.lit(self.BUCKETS)).cast("int").alias("bucket"),
        )
        MergedTable(batch_df.sparkSession, self.folder, "bucket").merge(
            batch_id,
            valid_df,
            lambda df: keep_latest(
                df, ["row_id"], ["scored_at", "score_id"], "n_scores"
            ),
            "row_id",
        )


class RunProgressJob(StreamJob):
    """Tracks each run's champion model and validation metrics from a stream of log entries.

    The streaming query is stateless. Each micro-batch writes its new entry ids to ``seen``, which
    is used to deduplicate later batches, and its per-run deltas to ``changes``. The deltas are
    compacted periodically to limit the number of files a reader has to open.
    """

    BATCHES_PER_COMPACTION = 64

    _FOLLOWED = {"champion": runs.CHAMPION, "auc_val": runs.AUC_VAL, "psi": runs.PSI}

    def __init__(self, spark: SparkSession, folder: str, known_runs: DataFrame):
        super().__init__(spark, folder)
        self.known_runs = known_runs

    def result(self) -> DataFrame:
        """Return one row per run with log entries; ``experiment`` is null for unknown runs."""
        progress_df = self._add(self._changes_before(self._n_batches()))
        experiments_df = self.known_runs.select("run_id", "experiment")
        return progress_df.join(experiments_df, "run_id", "left").select(
            "run_id",
            "experiment",
            "n_entries",
            "last_logged_at",
            *(F.col(name)["value"].alias(name) for name in self._FOLLOWED),
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._upsert)

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < self._n_batches():
            return
        new_entries_df = self._unseen(batch_df, batch_id)
        changes_df = new_entries_df.groupBy("run_id").agg(
            F.count("*").alias("n_entries"),
            F.max("logged_at").alias("last_logged_at"),
            *(
                runs.latest_entry(entry).alias(name)
                for name, entry in self._FOLLOWED.items()
            ),
        )
        if batch_id and batch_id % self.BATCHES_PER_COMPACTION == 0:
            changes_df = self._add(
                changes_df.unionByName(self._changes_before(batch_id))
            )
        for name, df in (
            ("seen", new_entries_df.select("entry_id", "logged_at")),
            ("changes", changes_df),
        ):
            df.write.parquet(
                f"{self.folder}/{name}/batch_id={batch_id}", mode="overwrite"
            )
        files.write_text(self.spark, f"{self.folder}/applied/{batch_id}")

    def _unseen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate entries within the batch and against previous batches.

        Duplicates share the original's timestamp, so files outside the batch's time range can be
        skipped.
        """
        schema = "entry_id bigint, logged_at timestamp_ntz, batch_id bigint"
        seen_df = read_or_empty(batch_df.sparkSession, f"{self.folder}/seen", schema)
        time_bounds = batch_df.agg(
            *(agg_fn("logged_at").cast("string") for agg_fn in (F.min, F.max))
        ).first()
        in_time_range = F.col("logged_at").between(
            *(F.lit(ts).cast("timestamp_ntz") for ts in time_bounds)
        )
        previous_df = seen_df.filter((F.col("batch_id") < batch_id) & in_time_range)
        return batch_df.dropDuplicates(["entry_id"]).join(
            previous_df, "entry_id", "left_anti"
        )

    def _changes_before(self, batch_id: int) -> DataFrame:
        entry_type = "struct<logged_at: timestamp_ntz, entry_id: bigint, value: {}>"
        schema = f"""run_id string, n_entries bigint, last_logged_at timestamp_ntz,
            champion {entry_type.format("string")}, auc_val {entry_type.format("double")},
            psi {entry_type.format("double")}"""
        if batch_id == 0:
            return create_small_dataframe(self.spark, [], schema)
        last_compacted_id = (
            (batch_id - 1) // self.BATCHES_PER_COMPACTION * self.BATCHES_PER_COMPACTION
        )
        paths = (
            f"{self.folder}/changes/batch_id={n}"
            for n in range(last_compacted_id, batch_id)
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def _n_batches(self) -> int:
        return files.count_entries(self.spark, f"{self.folder}/applied")

    def _add(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.groupBy("run_id").agg(
            F.sum("n_entries").alias("n_entries"),
            *(F.max(name).alias(name) for name in ("last_logged_at", *self._FOLLOWED)),
        )
