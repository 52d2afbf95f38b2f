"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints differ in at most k bits, one of their k // 2 + 1 segments differs in at most
one bit. They therefore share a *signature*: that segment with one position as a wildcard. An
equi-join on signatures finds candidates, which are then verified against the full fingerprints.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensa.functions.cleaning import as_column
from propensa.llm.arrays import as_bytes
from propensa.llm.components import connected_components
from propensa.llm.expressions import text_or_empty
from propensa.llm.frames import apply_block_udf, document_key, unique_column_name
from propensa.operators.lookup import salted_left_join
from propensa.session import materialize

HASH_SEED = 42

# Buckets with more fingerprints than this are split using signatures of the remaining segments.
MAX_BUCKET = 1024


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the minimum id in the connected component, or null if all its ids are null.
    A text shorter than a shingle counts as one shingle. Null, empty and blank texts have
    fingerprint 0 and are matched normally. Rows with a null or duplicate id are grouped by their
    own text. Other columns are ignored, and empty input returns no rows.
    """
    groups = _with_group_representative(
        documents, shingle_words, max_distance, id_col, text_col
    )
    return groups.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per ``near_duplicate_groups`` group, choosing the lowest id.

    Null ids sort last, and ties are broken by a hash of the row's content.
    """
    groups = _with_group_representative(
        documents, shingle_words, max_distance, id_col, text_col
    )
    key_col = unique_column_name(documents, "key")
    rank_col = unique_column_name(documents, "place")
    representatives = groups.select(F.col("first").alias(key_col)).distinct()
    content = F.struct(*map(as_column, documents.columns)).cast("string")
    dedup_window = Window.partitionBy(key_col).orderBy(F.xxhash64(content))
    candidates = documents.withColumn(key_col, document_key(id_col, text_col)).join(
        representatives, key_col, "semi"
    )
    ranked = candidates.withColumn(rank_col, F.row_number().over(dedup_window))
    return ranked.filter(F.col(rank_col) == 1).drop(key_col, rank_col)


def find_similar_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return adjacency lists of a ``node`` and its smaller ``neighbours`` within ``max_distance``.

    Every edge appears at least once. The input's ``fingerprint`` values must be distinct. Members
    of an oversized bucket already match on one segment, so the search repeats on the other bits.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    n_segments = max_distance // 2 + 1
    bit_width = 64
    adjacency_dfs = []
    pending = fingerprints.selectExpr(
        "fingerprint AS node", "fingerprint AS bits", "0L AS signature"
    )
    while True:
        segment_bits = -(-bit_width // n_segments)
        remaining_bits = (n_segments - 1) * segment_bits
        segments = _explode_segments(pending, n_segments, segment_bits)
        matched = segments.join(
            _shared_signatures(segments, segment_bits), ["segment", "scope"]
        )
        candidates = materialize(matched.drop("segment", "scope"))
        needs_split = (F.col("members") > MAX_BUCKET) & F.lit(
            0 < remaining_bits < bit_width
        )
        adjacency_dfs.append(
            _verify_candidates(candidates.filter(~needs_split), max_distance)
        )
        pending = candidates.filter(needs_split)
        bit_width = remaining_bits
        if pending.count() == 0:
            return reduce(DataFrame.union, adjacency_dfs)


def _with_group_representative(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and group representative's key (``first``)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprint = apply_block_udf(
        fingerprint_fn, text_or_empty(text_col), "value long"
    )["value"]
    key = document_key(id_col, text_col)
    fingerprinted = materialize(
        documents.select(key.alias("key"), fingerprint.alias("fingerprint"))
    )

    # Deduplicate first so that only distinct fingerprints are compared.
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("least"))
    )
    roots = connected_components(find_similar_fingerprints(distinct, max_distance))
    with_roots = distinct.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    representatives = with_roots.groupBy("root").agg(
        F.min("least")["key"].alias("first")
    )
    labels = salted_left_join(with_roots, representatives, ["root"]).select(
        "fingerprint", "first"
    )
    return salted_left_join(fingerprinted, labels, ["fingerprint"])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(as_bytes(texts).to_pylist()):
        # On bytes, lower() and split() only recognize A-Z and ASCII whitespace.
        words = text.lower().split()
        shingles = map(
            b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        majority_bits[row] = bit_counts > len(hashes) // 2
    return [np.packbits(majority_bits).view(np.int64)]


def _explode_segments(df: DataFrame, n_segments: int, segment_bits: int) -> DataFrame:
    """Explode ``bits`` into one row per ``segment``, leaving the remaining segments in ``bits``.

    Segments are comparable if they share a ``scope``: the same bit offset in the same bucket.
    """
    mask = (1 << segment_bits) - 1 if segment_bits < 64 else -1
    bit_offsets = F.lit([i * segment_bits for i in range(n_segments)])
    exploded = df.withColumn("low", F.explode(bit_offsets))
    return exploded.withColumn(
        "upper", F.expr("shiftrightunsigned(bits, low)")
    ).selectExpr(
        "node",
        f"upper & {mask}L AS segment",
        "xxhash64(signature, low) AS scope",
        f"bits & ~shiftleft(-1L, low) | shiftleft(upper >>> {segment_bits}, low) AS bits",
    )


def _shared_signatures(segments: DataFrame, segment_bits: int) -> DataFrame:
    """Return each shared ``signature`` and its bucket size (``members``) per distinct segment.

    Only two segments can produce a signature, with a 0 or a 1 at the wildcard position, so the join
    has no hot keys. Identical segments would match on every wildcard, so they get a single
    exact-match signature instead.
    """
    n_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    segment_counts = segments.groupBy("scope", "segment").agg(
        F.count("*").alias("members")
    )
    # Repartition explicitly: Spark sizes partitions by bytes and ignores the explode that follows.
    distinct = materialize(segment_counts.repartition(n_partitions, "segment", "scope"))

    wildcards = F.explode(F.sequence(F.lit(0), F.lit(segment_bits - 1)))
    variant = F.expr("segment | shiftleft(1L, wildcard)")
    index = distinct.withColumn("wildcard", wildcards).withColumn("variant", variant)
    join_keys = ["variant", "wildcard", "scope"]
    ones = index.filter("variant = segment").selectExpr(*join_keys, "members AS ones")
    zeros = index.filter("variant != segment").selectExpr(
        *join_keys, "members AS zeros"
    )
    one_bit_matches = ones.join(zeros, join_keys).selectExpr(
        "explode(array(variant, variant ^ shiftleft(1L, wildcard))) AS segment",
        "scope",
        "xxhash64(scope, variant, wildcard) AS signature",
        "ones + zeros AS members",
    )
    exact_matches = distinct.filter("members > 1").withColumn(
        "signature", F.xxhash64("scope", "segment")
    )
    return materialize(one_bit_matches.unionByName(exact_matches))


def _verify_candidates(signatures: DataFrame, max_distance: int) -> DataFrame:
    buckets = signatures.groupBy("signature").agg(
        F.collect_list("node").alias("bucket")
    )
    node = F.col("node")
    neighbours = F.filter(
        "bucket",
        lambda other: (other < node)
        & (F.bit_count(node.bitwiseXOR(other)) <= max_distance),
    )
    matches = signatures.select("signature", "node").join(buckets, "signature")
    return matches.select("node", neighbours.alias("neighbours"))
