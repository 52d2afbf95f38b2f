"""Store a corpus as a single stream of token ids, in shards compressed with Re-Pair grammars.

The output directory contains ``shards``, a Parquet table with one row per shard, and
``manifest.json``, which is written last. Each row stores the shard's document ids and lengths, the
four serialized arrays of its ``Grammar``, and its position in the stream: the partition that wrote
it (``part``) and the ``offset`` within that partition. The manifest records each partition's start
offset in the stream.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import fields
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.functions.cleaning import as_column
from propensa.llm import arrays
from propensa.llm.expressions import text_or_empty
from propensa.llm.grammar import Grammar
from propensa.llm.tokenizing import BlockEncoder
from propensa.sources import files

SHARD_TEXT_BYTES = 4 * 1024**2

_GRAMMAR_FIELDS = [field.name for field in fields(Grammar)]
_SHARD_SCHEMA = ", ".join(
    [
        "part long, offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>"
    ]
    + [f"{name} binary" for name in _GRAMMAR_FIELDS]
)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize documents, append ``end_id`` to each, and write them to a new directory in id order.

    A null or empty text produces only ``end_id``. Documents are never split across shards,
    regardless of length. Null ids sort first, and rows with duplicate ids are all written, ordered
    by text checksum. Other columns are ignored, and empty input writes an empty stream.
    """
    spark = documents.sparkSession
    encoder = spark.sparkContext.broadcast(BlockEncoder(tokenizer_path))
    df = documents.select(
        as_column(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    sort_cols = ["doc_id", "checksum"]
    partitioned = df.withColumn("checksum", F.crc32("text")).repartitionByRange(
        *sort_cols
    )
    sorted_df = partitioned.sortWithinPartitions(*sort_cols).select(
        "doc_id", F.make_valid_utf8("text")
    )
    compress = partial(_compress, encoder, end_id, SHARD_TEXT_BYTES)
    sorted_df.mapInArrow(compress, _SHARD_SCHEMA).write.parquet(
        f"{path}/shards", compression="zstd"
    )

    # Safe to collect: there is at most one row per shuffle partition.
    part_sizes = dict(
        _read_shards(spark, path).groupBy("part").sum("n_tokens").collect()
    )
    ordered_sizes = (
        part_sizes.get(part, 0) for part in range(max(part_sizes, default=0) + 1)
    )
    manifest = {
        "end_id": end_id,
        "part_starts": list(accumulate(ordered_sizes, initial=0)),
    }
    files.write_json(spark, f"{path}/manifest.json", manifest)


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Return each document's ``doc_id``, stream offset (``start``), ``n_tokens`` and token ``ids``.

    If ``packed``, ``ids`` is a binary column of little-endian 32-bit integers instead of an array.
    """
    part_starts = _read_part_starts(spark, path)

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_start, grammar in _deserialize_shards(batches, part_starts):
            lengths = shard["doc_lengths"].values.to_numpy()
            offsets = arrays.lengths_to_offsets(lengths)
            ids = grammar.ids().view("<i4")
            doc_tokens = (
                arrays.unflatten_bytes(ids, 4 * offsets)
                if packed
                else arrays.lists_from_offsets(ids, offsets)
            )
            columns = [
                shard["doc_ids"].values,
                shard_start + offsets[:-1],
                lengths,
                doc_tokens,
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    spark_type, arrow_type = (
        ("binary", pa.binary()) if packed else ("array<int>", pa.list_(pa.int32()))
    )
    int_fields = dict.fromkeys(["doc_id", "start", "n_tokens"], pa.int64())
    arrow_schema = pa.schema({**int_fields, "ids": arrow_type})
    spark_schema = f"doc_id long, start long, n_tokens long, ids {spark_type}"
    return _read_shards(spark, path).mapInArrow(decompress, spark_schema)


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Return the tokens in ``[start, end)`` as one row of ``start`` and ``ids`` per shard.

    Only shards overlapping the range are read, and only symbols within the range are expanded.
    """
    part_starts = _read_part_starts(spark, path)
    start = max(start, 0)
    end = max(end, start)
    first_part, last_part = (
        bisect_right(part_starts, position) - 1 for position in (start, end)
    )
    part, offset = F.col("part"), F.col("offset")
    shards = _read_shards(spark, path).filter(
        part.between(first_part, last_part)
        & (
            (part > first_part)
            | (offset + F.col("n_tokens") > start - part_starts[first_part])
        )
        & ((part < last_part) | (offset < end - part_starts[last_part]))
    )

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_start, grammar in _deserialize_shards(batches, part_starts):
            ids = grammar.ids_between(start - shard_start, end - shard_start).view(
                "<i4"
            )
            if len(ids):
                yield pa.record_batch(
                    {"start": [max(start, shard_start)], "ids": [ids]}
                )

    return shards.mapInArrow(decompress, "start long, ids array<int>")


def _compress(
    encoder: Broadcast[BlockEncoder],
    end_id: int,
    size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    offset = 0
    for doc_ids, texts in (batch.columns for batch in batches):
        for block in arrays.iter_block_slices(texts, size):
            ids, doc_offsets = encoder.value.encode(texts[block])
            stream = np.insert(ids, doc_offsets[1:], end_id)
            grammar, list_offsets = Grammar.of(stream), np.array(
                [0, len(doc_offsets) - 1]
            )
            shard = {
                "part": [partition_id],
                "offset": [offset],
                "n_tokens": [len(stream)],
            }
            shard["doc_ids"] = arrays.lists_from_offsets(doc_ids[block], list_offsets)
            shard["doc_lengths"] = arrays.lists_from_offsets(
                np.diff(doc_offsets).astype(np.int64) + 1, list_offsets
            )
            shard |= {
                name: [getattr(grammar, name).tobytes()] for name in _GRAMMAR_FIELDS
            }
            yield pa.record_batch(shard)
            offset += len(stream)


def _deserialize_shards(
    batches: Iterator[pa.RecordBatch], part_starts: list[int]
) -> Iterator[tuple[pa.StructScalar, int, Grammar]]:
    """Yield each shard's row, start offset in the stream, and deserialized grammar."""
    for batch in batches:
        for shard in batch.to_struct_array():
            shard_start = part_starts[shard["part"].as_py()] + shard["offset"].as_py()
            yield shard, shard_start, Grammar.from_bytes(
                *(shard[name].as_py() for name in _GRAMMAR_FIELDS)
            )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _read_part_starts(spark: SparkSession, path: str) -> list[int]:
    manifest = files.read_json(spark, f"{path}/manifest.json")
    if manifest is None:
        raise FileNotFoundError(f"{path} holds no complete token stream")
    return manifest["part_starts"]
