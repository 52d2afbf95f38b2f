"""Convert raw documents to SentencePiece ids in five checkpointed stages.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. ``DATA_DIR`` contains the
``documents`` and ``benchmark`` tables. A rerun with the same ``OUTPUT_DIR`` executes only the
stages that did not complete or whose input files have changed. Their previous output is archived
in ``_earlier``.

Every stage except the last preserves its input columns, including any extra ones. Nulls, duplicate
rows and empty tables are handled by the underlying operators.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.llm.decontamination import find_contamination
from propensa.llm.pieces import encode_pieces
from propensa.llm.quality import evaluate_quality, with_statistics
from propensa.llm.queries import PIECE_MODEL, read_corpus_table, tokenizer_file
from propensa.llm.secrets import scan_secrets
from propensa.llm.simhash import drop_near_duplicates
from propensa.session import build_session, new_workspace_path
from propensa.sources import files
from propensa.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are null, too short, too repetitive, or language/source outliers."""
    stats_df = with_statistics(
        _select_inputs_with_row_struct(docs, "text", "lang", "source")
    ).drop("text")
    return evaluate_quality(stats_df).filter("kept").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    contamination_df = find_contamination(
        _select_inputs_with_row_struct(docs, "text"), benchmark_df
    )
    return contamination_df.filter("n_hit = 0").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask all secrets and update ``n_chars`` if present. Rows without secrets are unchanged."""
    masked_row = F.col("row").withField("text", F.col("masked_text"))
    if "n_chars" in docs.columns:
        length = F.length("masked_text").cast(docs.schema["n_chars"].dataType)
        masked_row = masked_row.withField("n_chars", length)
    row = F.when(F.size("secrets") > 0, masked_row).otherwise(F.col("row"))
    return (
        scan_secrets(_select_inputs_with_row_struct(docs, "text"))
        .select(row.alias("row"))
        .select("row.*")
    )


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``ids``, ``score``, ``alternatives`` and ``round_trip``; a null text has no ids."""
    return encode_pieces(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("sentencepiece_encoding", encode),
]

# Tables that a stage reads in addition to the previous stage's output.
_AUXILIARY_TABLES = {drop_contaminated: ["benchmark"]}


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result under ``output_dir``.

    ``output_dir`` defaults to a new directory under the shared checkpoint directory.
    """
    output_root = output_dir or new_workspace_path(spark, "corpus")
    docs = read_corpus_table(spark, data_dir)
    source_path = table_path(data_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        stage_path = f"{output_root}/{stage_number}_{name}"
        input_paths = [
            source_path,
            *(
                table_path(data_dir, table)
                for table in _AUXILIARY_TABLES.get(stage, [])
            ),
        ]
        manifest = {
            "input_stamps": [
                files.fingerprint_listing(spark, input_path)
                for input_path in input_paths
            ]
        }
        if files.read_json(spark, f"{stage_path}/_receipt.json") != manifest:
            if files.exists(spark, stage_path):
                files.rename(
                    spark,
                    stage_path,
                    f"{output_root}/_earlier/{stage_number}_{name}-{uuid.uuid4().hex}",
                )
            stage(spark, docs, data_dir).write.parquet(stage_path)
            files.write_json(spark, f"{stage_path}/_receipt.json", manifest)
        docs = spark.read.parquet(stage_path)
        source_path = stage_path
    return docs


def _select_inputs_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns, plus the full row as a struct it will not overwrite."""
    return docs.select(F.struct("*").alias("row"), *columns)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
