"""Partition documents into size-limited shards by extendible hashing (Fagin et al., 1979).

A bucket holds the documents whose hash begins with its prefix. Only oversized buckets are split,
on the next bit, so most shard names remain stable as the corpus grows. A prefix is encoded as an
integer: a leading 1 bit followed by the prefix bits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from propensa.functions.cleaning import as_column
from propensa.llm.expressions import text_or_empty
from propensa.llm.frames import unique_column_name, with_struct_fields
from propensa.operators.lookup import Lookup
from propensa.session import materialize
from propensa.sources import files

MAX_SHARD_BYTES = 16 * 1024**2
HASH_BITS = 62
ID_BYTES = 8

# Depth levels resolved per pass over the hashes, beyond the average depth that the corpus needs.
LEVELS_PER_PASS = 6


def assign_shards(
    documents: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``shard`` (``h`` plus the bucket's prefix bits), its ``depth`` and the row's ``n_bytes``.

    A row's size is eight bytes for its id plus the UTF-8 length of its text (zero if null). The
    hash covers both, so null and duplicate ids do not cause skew. Exact duplicates cannot be split
    by hash; if they exceed their bucket's capacity, they go to suffixed overflow shards. A shard
    exceeds the limit only when it holds a single document larger than ``max_bytes``. Empty input
    returns no rows.
    """
    size = (F.octet_length(text_or_empty(text_col)) + ID_BYTES).cast("long")
    digest = F.xxhash64(as_column(id_col), as_column(text_col), size)
    full_hash = F.shiftrightunsigned(digest, 64 - HASH_BITS) + (1 << HASH_BITS)
    hashed_df = documents.select(
        F.struct("*").alias("row"), full_hash.alias("hash"), size.alias("n_bytes")
    )
    buckets_df, global_depth = _split_buckets(
        materialize(hashed_df.drop("row")), max_bytes
    )

    slotted_df = hashed_df.withColumn(
        "slot", _hash_prefix(F.col("hash"), F.lit(global_depth))
    )
    joined_df = Lookup(
        _build_bucket_directory(buckets_df, global_depth), ["slot"]
    ).attach(slotted_df, "buckets")
    matching_bucket = F.filter(
        "buckets", lambda b: b["prefix"] == _hash_prefix(F.col("hash"), b["depth"])
    )[0]
    sharded_df = with_struct_fields(joined_df, matching_bucket).withColumn(
        "shard", F.overlay(F.bin("prefix"), F.lit("h"), 1)
    )
    if buckets_df.filter("overflows").count():
        sharded_df = sharded_df.filter("NOT overflows").union(
            _assign_overflow_shards(sharded_df.filter("overflows"), max_bytes)
        )

    assignment_col = unique_column_name(documents, "place")
    assignment = F.struct("shard", "depth", "n_bytes").alias(assignment_col)
    return with_struct_fields(
        sharded_df.select("row.*", assignment), F.col(assignment_col)
    ).drop(assignment_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new directory, as one Parquet file per shard."""
    sharded_df.repartition("shard").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    files.write_json(
        sharded_df.sparkSession, f"{path}/_schema.json", sharded_df.schema.jsonValue()
    )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_shards``. Filters on ``shard`` benefit from partition pruning."""
    schema = files.read_json(spark, f"{path}/_schema.json")
    if schema is None:
        raise FileNotFoundError(f"{path} holds no complete set of shards")
    return spark.read.schema(StructType.fromJson(schema)).parquet(path)


def _split_buckets(hashes_df: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """Return the leaf buckets and the depth at which an average bucket fits in ``max_bytes``."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    n_rows, n_bytes = hashes_df.agg(F.count("*"), F.sum("n_bytes")).first()
    global_depth = min(n_rows, (n_bytes or 0) // max_bytes).bit_length()
    leaf_dfs = []
    min_depth = 0
    max_depth = min(global_depth + LEVELS_PER_PASS, HASH_BITS)
    while True:
        levels_df = materialize(_levels(hashes_df, min_depth, max_depth, max_bytes))
        leaf_dfs.append(levels_df.filter("NOT splits").drop("splits"))
        oversized_df = levels_df.filter(
            F.col("splits") & (F.col("depth") == max_depth)
        ).select("prefix")
        if not oversized_df.count():
            return reduce(DataFrame.union, leaf_dfs), global_depth
        join_condition = _hash_prefix(F.col("hash"), F.lit(max_depth)) == F.col(
            "prefix"
        )
        hashes_df = materialize(hashes_df.join(oversized_df, join_condition, "semi"))
        min_depth = max_depth + 1
        max_depth = min(max_depth + LEVELS_PER_PASS, HASH_BITS)


def _levels(
    hashes_df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets from ``min_depth`` to ``max_depth``, and whether each ``splits`` again."""
    aggs = [F.sum("n_bytes").alias("n_bytes"), F.sum("n_rows").alias("n_rows")]
    aggs += [F.min("least").alias("least"), F.max("most").alias("most")]
    row_stats_df = hashes_df.selectExpr(
        "n_bytes", "1 AS n_rows", "hash AS least", "hash AS most"
    )
    prefix_stats_df = row_stats_df.groupBy(
        _hash_prefix(F.col("least"), F.lit(max_depth)).alias("cell")
    ).agg(*aggs)
    exploded_df = prefix_stats_df.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    prefix = _hash_prefix(F.col("least"), F.col("depth")).alias("prefix")
    nodes_df = exploded_df.groupBy("depth", prefix).agg(*aggs)

    def should_split(n_bytes: Column, min_hash: Column, max_hash: Column) -> Column:
        return (n_bytes > max_bytes) & (min_hash < max_hash)

    sibling_window = Window.partitionBy(F.shiftright("prefix", 1))
    parent_stats = (
        F.sum("n_bytes").over(sibling_window),
        F.min("least").over(sibling_window),
        F.max("most").over(sibling_window),
    )
    flagged_df = nodes_df.withColumn(
        "arises", (F.col("depth") == 0) | should_split(*parent_stats)
    )
    return flagged_df.filter("arises").select(
        "depth",
        "prefix",
        ((F.col("n_bytes") > max_bytes) & (F.col("n_rows") > 1)).alias("overflows"),
        should_split(F.col("n_bytes"), F.col("least"), F.col("most")).alias("splits"),
    )


def _build_bucket_directory(buckets_df: DataFrame, global_depth: int) -> DataFrame:
    """Map each ``slot`` (a hash prefix at the global depth) to its ``buckets``.

    A shallower bucket spans several slots. The few deeper buckets share a slot, so that a single
    skewed bucket cannot double the directory size.
    """
    suffix_bits = F.lit(HASH_BITS) - F.col("depth")
    first_hash = F.call_function("shiftleft", F.col("prefix"), suffix_bits)
    last_hash = first_hash + (
        F.call_function("shiftleft", F.lit(1).cast("long"), suffix_bits) - 1
    )
    slots = F.sequence(
        *(_hash_prefix(bound, F.lit(global_depth)) for bound in (first_hash, last_hash))
    )
    exploded_df = buckets_df.select(
        F.explode(slots).alias("slot"), F.struct("*").alias("bucket")
    )
    return exploded_df.groupBy("slot").agg(F.collect_list("bucket").alias("buckets"))


def _assign_overflow_shards(duplicates_df: DataFrame, max_bytes: int) -> DataFrame:
    """Assign exact duplicates to overflow shards, separately for each input partition."""
    row_index = (
        F.row_number().over(Window.partitionBy("shard", "origin").orderBy("hash")) - 1
    )
    overflow_index = F.floor(
        row_index / F.greatest(F.floor(max_bytes / F.col("n_bytes")), F.lit(1))
    )
    tagged_df = duplicates_df.withColumn("origin", F.spark_partition_id())
    return tagged_df.withColumn(
        "shard", F.concat_ws("-", "shard", "origin", overflow_index)
    ).drop("origin")


def _hash_prefix(full_hash: Column, depth: Column) -> Column:
    return F.call_function("shiftright", full_hash, HASH_BITS - depth)
