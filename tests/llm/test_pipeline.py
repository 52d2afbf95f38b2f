"""End-to-end tests for the corpus pipeline."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from propensa.session import create_small_dataframe
from propensa.sources import files
from tests.comparing import get_file_mtimes
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, table

CONFLICTING_COLUMNS = ("row", "kept", "key", "n_hit", "secrets", "masked_text")


def write_inputs(spark, data_dir, rows):
    metadata_cols = {
        "lang": F.lit("xx"),
        "source": F.lit(None).cast("string"),
        "n_chars": F.length("text"),
    }
    documents_df = table(spark, rows, *CONFLICTING_COLUMNS).withColumns(metadata_cols)
    documents_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_small_dataframe(
        spark, [(1, generate_text(15, seed=999))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return documents_df.dtypes


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [(100 + i, generate_text(300, seed=100 + i)) for i in range(60)]
    rows += [
        (200, generate_text(300, seed=50).replace(" ", "*** ")),
        (201, rows[0][1] + " "),
    ]
    rows += [(202, f"{generate_text(200, seed=51)} {generate_text(15, seed=999)}")]
    # Dummy password for the test, not a real credential.
    rows += [(203, generate_text(200, seed=52) + " password=notreal123")]
    input_dtypes = write_inputs(spark, tmp_path, rows + EDGE_CASE_ROWS)
    encoded_rows = corpus_pipeline.run(
        spark, str(tmp_path), f"{tmp_path}/out"
    ).collect()

    stage_dfs = [
        spark.read.parquet(str(path)) for path in sorted((tmp_path / "out").iterdir())
    ]
    assert [df.dtypes for df in stage_dfs[:-1]] == [input_dtypes] * 4
    bad_ids_by_stage = [
        {row.doc_id for row in df.collect()} & {1, 200, 201, 202} for df in stage_dfs
    ]
    assert bad_ids_by_stage == [{201, 202}, {202}, set(), set(), set()]
    doc_ids = [row.doc_id for row in encoded_rows]
    assert {*range(100, 160), 203, 2**62} <= set(doc_ids) and doc_ids.count(5) == 1
    assert encoded_rows[doc_ids.index(203)].text.endswith(" password=[SECRET]")
    for row in encoded_rows:
        assert row.round_trip and row.ids and row.n_chars == len(row.text)
        assert {row[name] for name in CONFLICTING_COLUMNS} == {"mine"}

    mtimes_before = get_file_mtimes(tmp_path / "out")
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count() == len(
        encoded_rows
    )
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


def test_rerun_recomputes_only_incomplete_or_stale_stages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [corpus_pipeline.STAGES[i] for i in (3, 2, 4)]
    )
    write_inputs(spark, tmp_path, [(i, generate_text(50, seed=i)) for i in range(3)])
    output_dir = tmp_path / "out"

    def run_pipeline():
        mtimes_before = get_file_mtimes(output_dir)
        doc_ids = {
            row.doc_id
            for row in corpus_pipeline.run(
                spark, str(tmp_path), str(output_dir)
            ).collect()
        }
        written_stages = {
            path.parent.name[0]
            for path in output_dir.glob("*/part-*")
            if path not in mtimes_before
        }
        return doc_ids, "".join(sorted(written_stages))

    assert run_pipeline() == ({0, 1, 2}, "123")
    first_run_files = {path.name for path in get_file_mtimes(output_dir)}

    new_item_df = create_small_dataframe(
        spark, [(2, generate_text(50, seed=1))], "item_id long, text string"
    )
    new_item_df.write.parquet(f"{tmp_path}/benchmark.parquet", mode="append")
    assert run_pipeline() == ({0, 2}, "23")

    documents_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    new_document_df = documents_df.filter("doc_id = 2").withColumn(
        "doc_id", F.col("doc_id") + 1
    )
    new_document_df.write.parquet(f"{tmp_path}/documents.parquet", mode="append")
    assert run_pipeline() == ({0, 2, 3}, "123")

    # Simulate an interrupted write with a truncated _receipt.json.
    files.write_text(spark, f"{output_dir}/3_sentencepiece_encoding/_receipt.json", "{")
    assert run_pipeline() == ({0, 2, 3}, "3")
    assert first_run_files <= {
        path.name for path in get_file_mtimes(output_dir / "_earlier")
    }


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_contaminated, corpus_pipeline.mask_secrets]
)
def test_downstream_stages_leave_edge_case_rows_unchanged(spark, tmp_path, stage):
    write_inputs(spark, tmp_path, EDGE_CASE_ROWS)
    documents_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert stage(spark, documents_df, str(tmp_path)).collect() == documents_df.collect()


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_inputs(spark, tmp_path, [])
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids").collect()
        == []
    )
