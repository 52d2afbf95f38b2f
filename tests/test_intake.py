"""Tests for CSV ingestion and merging loads into stored tables. All test data is synthetic."""

import gzip
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from propensa.plans.intake import ingest_folder, merge_load
from propensa.queries import intake
from propensa.queries.inputs import customers
from propensa.sources import files
from propensa.sources.customers import read_csv, read_csv_lines, read_customers
from tests.comparing import get_file_mtimes, collect_sorted_rows


@pytest.fixture
def tiny_splits(spark):
    """Force Spark to split even small files into multiple input partitions."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_schema_inference_ignores_null_tokens(spark, tmp_path):
    path = tmp_path / "customers.csv"
    path.write_text(
        "key_value,whole,fraction,flag,word,blank\n"
        '007,1,1,True,"a, ""b""",\n'
        "008,null,2.5e1,NA,1,#N/A\n"
        "009,NA,-nan,FALSE,,\n"
    )
    df = read_csv(spark, str(path))
    types = [data_type for _, data_type in df.dtypes]
    assert types == ["string", "bigint", "double", "boolean", "string", "double"]
    assert collect_sorted_rows(df) == [
        ("007", 1, 1.0, True, 'a, "b"', None),
        ("008", None, 25.0, None, "1", None),
        ("009", None, None, False, None, None),
    ]
    assert (
        dict(read_csv(spark, str(path), {"whole": "float"}).dtypes)["whole"] == "float"
    )


@pytest.mark.usefixtures("tiny_splits")
def test_csv_row_id_matches_row_position(spark, tmp_path):
    path = tmp_path / "customers.csv"
    path.write_text("n\n" + "".join(f"{n}\n" for n in range(1, 301)))
    assert collect_sorted_rows(read_customers(spark, str(path))) == [
        (n, n) for n in range(1, 301)
    ]


@pytest.mark.usefixtures("tiny_splits")
def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [
        "" if line_no % 50 == 0 else f"line {line_no}" for line_no in range(1, 201)
    ]
    input_dir = tmp_path / "día 1"
    (input_dir / "a+b").mkdir(parents=True)
    (input_dir / "a+b" / "100% big.csv").write_bytes(
        "".join(f"{x}\r\n" for x in lines).encode()
    )
    (input_dir / "packed.csv.gz").write_bytes(gzip.compress(b"only"))
    (input_dir / "notes.txt").write_text("not a delivery")
    assert collect_sorted_rows(read_csv_lines(spark, str(input_dir))) == [
        *(
            ("a+b/100% big.csv", line_no, line)
            for line_no, line in enumerate(lines, start=1)
        ),
        ("packed.csv.gz", 1, "only"),
    ]


def test_ingest_loads_files_once_partitions_by_month_and_quarantines_bad_rows(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    table_dir = tmp_path / "table"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        'p_codmes,key_value,edad\n201911.0,007,30\nx,008,31\n1,"open\n'
    )
    ingest_folder(spark, str(input_dir), str(table_dir))
    (input_dir / "b.csv").write_text("flag,key_value,p_codmes\ntrue,009,201912\n,,,\n")
    table = ingest_folder(spark, str(input_dir), str(table_dir))

    assert collect_sorted_rows(table.account()) == [
        ("a.csv", 1, 2, 201911, 201911),
        ("b.csv", 1, 1, 201912, 201912),
    ]
    assert collect_sorted_rows(table.quarantine()) == [
        ("a.csv", 3, "unusable p_codmes", "x,008,31"),
        ("a.csv", 4, "broken quoting", '1,"open'),
        ("b.csv", 3, "more cells than the header", ",,,"),
    ]
    assert collect_sorted_rows(
        table.customer_table(), "row_id", "p_codmes", "key_value", "edad", "flag"
    ) == [
        (1, 201911, "007", 30, None),
        (2, 201912, "009", None, True),
    ]
    partitions = {path.name for path in table_dir.glob("records/*/rejected=false/*")}
    assert partitions == {"p_codmes=201911", "p_codmes=201912"}


def test_interrupted_load_is_not_committed_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    table_dir = str(tmp_path / "table")
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("p_codmes\n201911\n")
    table = ingest_folder(spark, str(input_dir), table_dir)
    (input_dir / "b.csv").write_text("p_codmes\n201912\n")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write_text", fail)
        ingest_folder(spark, str(input_dir), table_dir)
    assert collect_sorted_rows(table.accepted(), "p_codmes") == [(201911,)]
    ingest_folder(spark, str(input_dir), table_dir)
    assert collect_sorted_rows(table.accepted(), "p_codmes") == [(201911,), (201912,)]


def fail(*_):
    raise OSError("stopped")


def get_expected_latest_versions(df):
    """Return the ``(row_id, n_versions)`` pairs expected after deduplication."""
    versions = {}
    for row in df.select("row_id", "p_codmes", "key_value", "loaded_at").collect():
        is_key_missing = row.p_codmes is None or row.key_value in (
            None,
            "",
            "null",
            "None",
            "0000000000",
        )
        key = row.row_id if is_key_missing else (row.p_codmes, row.key_value)
        versions.setdefault(key, []).append((row.loaded_at, row.row_id))
    return sorted((max(rows)[1], len(rows)) for rows in versions.values())


def test_merge_is_order_independent_and_recovers_from_failure(
    spark, rough_dir, tmp_path, monkeypatch
):
    source_df = customers(spark, rough_dir)
    output_dir = str(tmp_path)
    loads = {
        f"load/{part}": source_df.filter(F.col("row_id") % 3 == part)
        for part in range(3)
    }
    merge_load(loads["load/2"], "load/2", output_dir)

    original_write = files.write_text
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            files,
            "write_text",
            lambda *args: fail() if "applied" in args[1] else original_write(*args),
        )
        merge_load(loads["load/0"], "load/0", output_dir)

    for name in ("load/1", "load/0", "load/2"):
        merged_df = merge_load(loads[name], name, output_dir)
    assert merged_df.columns == [*source_df.columns, "n_versions"]
    assert collect_sorted_rows(
        merged_df, "row_id", "n_versions"
    ) == get_expected_latest_versions(source_df)


def test_merge_preserves_other_partitions_and_existing_columns(
    spark, small_dir, tmp_path
):
    source_df = customers(spark, small_dir)
    merge_load(source_df, "all", str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path / "table")
    late_df = (
        source_df.filter("p_codmes = 201903")
        .limit(1)
        .withColumn("row_id", F.lit(10**10))
    )
    merge_load(late_df.drop("edad"), "late", str(tmp_path))

    changed_files = mtimes_before.items() ^ get_file_mtimes(tmp_path / "table").items()
    assert {path.parent.name for path, _ in changed_files} == {"p_codmes=201903"}
    assert "edad" in spark.read.parquet(f"{tmp_path}/table/p_codmes=201903").columns


def test_merge_writes_rows_once_and_limits_file_count(
    spark, small_dir, tmp_path, many_partitions
):
    source_df = customers(spark, small_dir)
    merge_load(source_df, "first", str(tmp_path))
    existing_names = {path.name for path in get_file_mtimes(tmp_path)}
    merge_load(source_df, "again", str(tmp_path))
    new_files = {
        path for path in get_file_mtimes(tmp_path) if path.name not in existing_names
    }
    assert new_files == get_file_mtimes(tmp_path / "table").keys()
    files_per_partition = Counter(path.parent for path in new_files)
    assert (
        max(files_per_partition.values()) <= 3
        and len(new_files) < len(files_per_partition) + 8
    )


def test_handles_headers_differing_only_in_case(spark, tmp_path):
    headers = {
        "history": "edad,segmento,Segmento,ROW_ID",
        "current": "Edad,SEGMENTO,n_productos,x",
    }
    for dataset, header in headers.items():
        (tmp_path / "inbox" / dataset).mkdir(parents=True)
        (tmp_path / "inbox" / dataset / "a.csv").write_text(f"{header}\n30,1,2,3\n")
    read_csv_lines(spark, f"{tmp_path}/inbox").write.parquet(
        f"{tmp_path}/extract_lines.parquet"
    )
    aligned_df = intake.align_columns(spark, str(tmp_path))
    assert collect_sorted_rows(aligned_df, "side", "edad", "n_productos") == [
        ("test", 0, 2),
        ("train", 30, 0),
    ]

    customers_df = ingest_folder(
        spark, f"{tmp_path}/inbox", f"{tmp_path}/table"
    ).customer_table()
    customers_df.write.parquet(f"{tmp_path}/customers")
    stored_df = spark.read.parquet(f"{tmp_path}/customers")
    assert collect_sorted_rows(stored_df, "row_id", "segmento") == [(1, None), (2, 1)]
    assert sum(name.lower().startswith("segmento") for name in stored_df.columns) == 3


def test_month_filter_is_pushed_down_for_table_without_row_ids(spark, tmp_path, capsys):
    source_df = spark.range(0, 90, 1, 3).selectExpr(
        "id", "int(201901 + id % 3) AS p_codmes"
    )
    source_df.write.parquet(f"{tmp_path}/table")
    filtered_df = read_customers(spark, f"{tmp_path}/table").filter("p_codmes = 201902")
    filtered_df.explain("formatted")
    assert re.search(
        r"PushedFilters: .*EqualTo\(p_codmes,201902\)", capsys.readouterr().out
    )
    assert collect_sorted_rows(filtered_df, "row_id", "id") == [
        (n + 1, n) for n in range(1, 90, 3)
    ]
