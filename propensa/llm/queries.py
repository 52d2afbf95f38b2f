"""Queries that run each operator with default settings on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.llm.class_model import score_documents, train_class_model
from propensa.llm.decontamination import find_contamination
from propensa.llm.expressions import total_span_length, text_or_empty
from propensa.llm.frames import add_package_to_worker_path
from propensa.llm.pieces import encode_pieces
from propensa.llm.quality import evaluate_quality, with_statistics
from propensa.llm.repeats import remove_repeats
from propensa.llm.secrets import PATTERN_RULES, scan_secrets
from propensa.llm.sharding import assign_shards, read_shards, write_shards
from propensa.llm.simhash import near_duplicate_groups
from propensa.llm.token_files import read_token_files, write_token_files
from propensa.session import new_workspace_path
from propensa.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text) or ``pages``."""
    add_package_to_worker_path(spark)
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def piece_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's four best SentencePiece encodings and whether it round-trips."""
    documents = read_corpus_table(spark, data_dir)
    encoded_df = encode_pieces(documents, tokenizer_file(PIECE_MODEL, tokenizer_dir))
    n_pieces = F.size("ids").cast("long").alias("n_pieces")
    return encoded_df.select(
        "doc_id", n_pieces, "score", "round_trip", "ids", "alternatives"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return per-document statistics."""
    return remove_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        total_span_length(F.col("removed_spans")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write size-limited shards and read back each document's shard, size and checksum."""
    path = new_workspace_path(spark, "shards")
    write_shards(assign_shards(read_corpus_table(spark, data_dir)), path)
    checksum = F.crc32(text_or_empty("text")).alias("text_crc32")
    return read_shards(spark, path).select(
        "doc_id", "shard", "depth", "n_bytes", checksum
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the pattern-rule matches."""
    kinds = [rule.kind for rule in PATTERN_RULES]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*selected_kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def token_stream(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token ids, and read each document's offset and checksum."""
    path = new_workspace_path(spark, "tokens")
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    write_token_files(read_corpus_table(spark, data_dir), path, tokenizer_path, END_ID)
    documents = read_token_files(spark, path, packed=True)
    return documents.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class-based language model trained on an 80% split."""
    held_out = (
        (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1).alias("held_out")
    )
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text", held_out)
    model = train_class_model(documents.filter("NOT held_out"))
    return score_documents(documents, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, distance to its (lang, source) group and filter result."""
    stats_df = with_statistics(read_corpus_table(spark, data_dir)).drop("text")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluate_quality(stats_df).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )
