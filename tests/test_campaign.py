"""End-to-end tests of campaign runs through the library API and the CLI."""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from propensa import cli
from propensa.models.scoring import score
from propensa.models.trees import load_latest_models
from propensa.operators import runs
from propensa.operators.accuracy import accuracy
from propensa.operators.run_files import parse_model_catalog
from propensa.operators.validation import InputError
from propensa.plans import campaign, past_runs
from propensa.plans.campaign import run_campaign, run_with_saved_model
from propensa.plans.report import report_campaign
from propensa.queries import campaign as campaign_queries
from propensa.queries import campaign_sql
from propensa.queries.inputs import customers
from propensa.queries.shared_sql import ranked, replica_columns
from propensa.settings import Sampling, Settings, Tracking, Training, read_settings
from propensa.sources.delimited import read_replica, read_scored
from propensa.sources.model_store import ModelStore
from propensa.sources.run_log import RunLog
from propensa.sources.tables import read_table, table_path
from tests.comparing import (
    assert_same_table,
    with_read_counter,
    get_file_mtimes,
    collect_sorted_rows,
    run_sql,
)

RUN_TIME = datetime(2020, 1, 15, 6)
TINY_BUDGET = Training(("catb",), trials=1, max_rounds=2, patience=1, max_decay_pct=100)


@pytest.fixture
def settings(rough_dir, tmp_path):
    input_path = table_path(rough_dir, "customer_months")
    return Settings(
        input_path, str(tmp_path), sampling=Sampling(folds=2), training=TINY_BUDGET
    )


def stop(*_, **__):
    raise OSError("stopped")


def test_run_scores_and_ranks_validation_month(spark, medium_dir, tmp_path):
    replica = campaign_queries.campaign_run(spark, medium_dir)
    labels_df = (
        customers(spark, medium_dir)
        .where("p_codmes = 201912")
        .select("row_id", "target")
    )
    assert collect_sorted_rows(replica, "row_id") == collect_sorted_rows(
        labels_df, "row_id"
    )
    assert accuracy(replica.join(labels_df, "row_id"), score="score").first().auc > 0.70

    pq.write_table(replica.toArrow(), tmp_path / "replica.parquet")
    scores_sql = f"""(
        SELECT row_id, 201912 AS p_codmes, coddoc AS key_value, variable1 AS grp_campecs06m,
               variable2 AS prob_value, variable3 AS monto, score AS prob
        FROM '{tmp_path}/replica.parquet')"""
    columns = replica_columns("EC_OMNICANAL", "2020-01-15 06:00:00")
    expected_sql = f"SELECT row_id, {columns} FROM ({ranked(scores_sql, 'row_id')})"
    assert_same_table(replica, run_sql(medium_dir, expected_sql))


def test_monitoring_and_ranking_read_dirty_scores_once(spark, settings, monkeypatch):
    # Synthetic scores with duplicate rows and missing or infinite values.
    ids_df = spark.range(60).selectExpr("id % 50 AS row_id")
    val_df = ids_df.selectExpr(
        "row_id",
        "201912 AS p_codmes",
        "nullif(string(row_id % 9), '0') AS key_value",
        "nullif('G' || row_id % 5, 'G0') AS grp_campecs06m",
        "double(nullif(row_id % 4, 0)) AS prob_value",
        "double(nullif(row_id % 7, 0)) AS monto",
        "int(nullif(row_id % 3, 2)) AS target",
        "if(row_id < 3, array(null, double('nan'), double('inf'))[int(row_id)], row_id / 50) prob",
    )
    (counted_df, read_counter), train_df = with_read_counter(val_df), val_df.selectExpr(
        "prob * prob AS prob"
    )
    monkeypatch.setattr(campaign._CampaignRun, "train", lambda *_: "model")
    monkeypatch.setattr(campaign, "_log_champion", lambda *_: None)
    monkeypatch.setattr(
        campaign._CampaignRun, "score", lambda *_: (train_df, counted_df)
    )
    replica = run_campaign(spark, settings, RUN_TIME)
    assert read_counter.value == 60

    expected_df = campaign.to_replica(
        campaign.rank_customers(val_df), "EC_OMNICANAL", RUN_TIME, "row_id"
    )
    assert_same_table(replica, expected_df)
    logged_values = collect_sorted_rows(
        past_runs.get_run_log(spark, settings).values(), "entry_name", "num_value"
    )
    assert campaign.monitor(train_df, val_df).metrics.items() <= set(logged_values)


def test_failed_run_resumes_without_duplicate_outputs(
    spark, settings, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(campaign, "write_replica", stop)
        run_campaign(spark, settings, RUN_TIME)
    for completed_stage in ("prepare", "hold_contest", "score", "monitor"):
        monkeypatch.setattr(campaign, completed_stage, stop)
    replica = run_campaign(spark, settings, RUN_TIME)

    for destination in settings.destinations:
        exported_df = read_replica(spark, destination, "EC_OMNICANAL", 201912)
        assert_same_table(exported_df, replica.drop("row_id"))
    assert (
        read_scored(spark, f"{tmp_path}/scored.csv", "row_id").count()
        == replica.count()
        > 0
    )
    (model_dir,) = (tmp_path / "models").iterdir()
    assert model_dir.name.startswith("2020-01-15_06-00-00")

    log = RunLog(spark, f"{tmp_path}/run_log")
    runs_df = runs.scan_runs(log.runs(), log.entries(), "cross_sell").orderBy(
        "run_status"
    )
    failed_run, finished_run = runs_df.collect()
    assert (failed_run.run_status, finished_run.run_status) == ("FAILED", "FINISHED")
    assert None not in tuple(finished_run) and finished_run.champion == "catb"
    report = json.loads((tmp_path / "monitoring/monitoring.json").read_text())
    assert finished_run.val_psi == report["psi_score"]
    assert (
        parse_model_catalog(log.files()).first().auc_test
        == finished_run.champion_auc_test
    )
    assert ("model", str(model_dir)) in collect_sorted_rows(
        log.values(), "entry_name", "text_value"
    )
    assert [row.available for row in report_campaign(spark, settings).collect()] == [
        True
    ] * 6

    assert past_runs.load_run_model(log, finished_run.run_id).name == model_dir.name
    assert past_runs.load_run_model(log, "unknown") is None

    mtimes_before = get_file_mtimes(tmp_path)
    assert_same_table(run_campaign(spark, settings, RUN_TIME), replica)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_run_archives_scored_table_and_empty_rerun_preserves_reports(
    spark, settings, tmp_path
):
    business_columns = (*settings.preparation.business_columns, "segmento", "edad")
    preparation = replace(settings.preparation, business_columns=business_columns)
    settings = replace(settings, preparation=preparation)
    replica = run_campaign(spark, settings, RUN_TIME, "first")
    scored_df = read_scored(spark, f"{tmp_path}/scored.csv", "row_id", business_columns)
    reports = {path: path.read_bytes() for path in (tmp_path / "monitoring").iterdir()}

    empty_month_settings = replace(
        settings, sampling=replace(settings.sampling, validation_month=203001)
    )
    assert run_campaign(spark, empty_month_settings, RUN_TIME).collect() == []
    assert {path: path.read_bytes() for path in reports} == reports

    archived_df = past_runs.read_archived_scored_tables(
        past_runs.get_run_log(spark, settings), ["first"]
    )
    assert all(f"{tmp_path}/artifacts/" in path for path in archived_df.inputFiles())
    assert (
        archived_df.count() == replica.count()
        and not archived_df.where("edad > 0").isEmpty()
    )
    assert_same_table(
        archived_df.drop("run_id").withColumn("edad", archived_df.edad.cast("string")),
        scored_df,
    )


def test_baseline_is_stored_separately_with_only_score_column(
    spark, rough_dir, settings, monkeypatch
):
    monitor_args = []
    monkeypatch.setattr(
        campaign, "monitor", lambda *args, **_: monitor_args.extend(args) or stop()
    )
    with pytest.raises(OSError):
        run_campaign(spark, settings, RUN_TIME)
    train_df, val_df, _ = monitor_args

    assert spark.read.parquet(*train_df.inputFiles()).columns == ["prob"]
    assert not set(train_df.inputFiles()) & set(val_df.inputFiles())
    prepared = campaign.prepare(customers(spark, rough_dir))
    model = ModelStore(spark, settings.locate(settings.paths.models)).newest()
    full_val_df = spark.read.parquet(*val_df.inputFiles())
    for split, stored_df in (
        ("train", train_df),
        ("val", val_df),
        ("val", full_val_df),
    ):
        assert_same_table(
            stored_df, score(prepared.split(split), model).select(stored_df.columns)
        )


def test_run_is_logged_at_start_and_stays_logged_if_killed(spark, settings):
    log = past_runs.get_run_log(spark, settings)
    states = []

    def on_stage(stage):
        states.extend(
            collect_sorted_rows(
                runs.run_states(log.runs(), log.entries()).drop("experiment")
            )
        )
        if stage == "champion":
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        run_campaign(spark, settings, RUN_TIME, "cut", on_stage)
    on_stage("afterwards")
    assert [state[:4] for state in states] == [("cut", "RUNNING", False, 10)] * 3
    assert [state[4] is not None for state in states] == [False, True, True]


def test_validation_labels_do_not_influence_scores(
    spark, rough_dir, settings, tmp_path
):
    settings = replace(settings, tracking=Tracking(enabled=False))
    replica = run_campaign(spark, settings, RUN_TIME)
    available = dict(
        collect_sorted_rows(report_campaign(spark, settings), "section", "available")
    )
    assert [section for section, has_rows in available.items() if not has_rows] == [
        "run_history"
    ]
    assert not (tmp_path / "run_log").exists()

    flipped_label = F.when(F.col("p_codmes") == 201912, 1 - F.col("target")).otherwise(
        F.col("target")
    )
    altered_df = (
        customers(spark, rough_dir).withColumn("target", flipped_label).repartition(3)
    )
    altered_df.write.parquet(f"{tmp_path}/altered")
    altered_settings = replace(
        settings, input_path=f"{tmp_path}/altered", output_root=f"{tmp_path}/other"
    )
    assert_same_table(run_campaign(spark, altered_settings, RUN_TIME), replica)


def test_run_without_champion_skips_model_save_and_export(spark, settings, tmp_path):
    strict_settings = replace(
        settings, training=replace(TINY_BUDGET, max_decay_pct=-100)
    )
    assert run_campaign(spark, strict_settings, RUN_TIME).collect() == []
    assert {path.name for path in tmp_path.iterdir()} == {"work", "run_log"}
    tags_df = RunLog(spark, f"{tmp_path}/run_log").values().where("kind = 'tag'")
    assert collect_sorted_rows(tags_df, "entry_name", "text_value") == [
        ("champion", "none")
    ]


def test_missing_label_column_raises_with_column_name(spark, settings):
    invalid_settings = replace(
        settings, preparation=replace(settings.preparation, label="bought")
    )
    with pytest.raises(InputError, match="bought"):
        run_campaign(spark, invalid_settings, RUN_TIME)


def test_adapt_input_transforms_input_without_writing_a_copy(
    spark, rough_dir, settings, tmp_path
):
    log = past_runs.get_run_log(spark, settings)
    calls = []

    def drop_amount(df):
        calls.append((df.count(), log.runs().first().run_status))
        return df.drop("monto")

    with pytest.raises(ValueError, match="run_id"):
        run_campaign(spark, settings, RUN_TIME, adapt_input=drop_amount)
    with pytest.raises(InputError, match="monto"):
        run_campaign(spark, settings, RUN_TIME, "variant", adapt_input=drop_amount)
    assert calls == [(customers(spark, rough_dir).count(), "RUNNING")]
    assert collect_sorted_rows(log.runs(), "run_id", "run_status") == [
        ("variant", "FAILED")
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["run_log"]


@pytest.mark.parametrize("stage", ["rank_customers", "write_scored", "write_replica"])
def test_saved_model_run_resumes_after_stage_failure(
    spark, rough_dir, settings, monkeypatch, stage
):
    (model,) = load_latest_models(read_table(spark, rough_dir, "model_trees"))
    args = (spark, settings, model, 202001, datetime(2020, 2, 15, 6))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(campaign, stage, stop)
        run_with_saved_model(*args)
    monkeypatch.setattr(campaign, "read_customers", stop)
    replica = run_with_saved_model(*args)
    assert_same_table(replica, run_sql(rough_dir, campaign_sql.SAVED_MODEL_REPLICA))
    exported_df = read_replica(spark, settings.destinations[-1], "EC_OMNICANAL", 202001)
    assert_same_table(exported_df, replica.drop("row_id"))


def test_empty_month_exports_nothing(spark, rough_dir, settings, tmp_path):
    (model,) = load_latest_models(read_table(spark, rough_dir, "model_trees"))
    assert (
        run_with_saved_model(spark, settings, model, 203001, RUN_TIME).collect() == []
    )
    assert [path.name for path in tmp_path.iterdir()] == ["work"]


def test_report_before_first_run_has_six_empty_sections(spark, settings, tmp_path):
    for sections_df in (
        report_campaign(spark, settings),
        campaign_queries.campaign_report(spark, f"{tmp_path}/no_tables"),
    ):
        assert (
            collect_sorted_rows(sections_df, "available", "n_rows") == [(False, 0)] * 6
        )


def test_cli_produces_replica_and_report_from_csv(spark, small_dir, tmp_path):
    customers_pdf = pq.read_table(table_path(small_dir, "customer_months")).to_pandas()
    input_pdf = customers_pdf.drop(columns=["row_id", "loaded_at", "observacion"])
    input_pdf.rename(columns={"target": "bought"}).to_csv(
        tmp_path / "customers.csv", index=False
    )
    config_path = tmp_path / "campaign.toml"
    config_path.write_text(f"""
        input_path = "{tmp_path}/customers.csv"
        output_root = "{tmp_path}/out"
        preparation.label = "bought"
        sampling.folds = 2
        training = {{families = ["catb"], trials = 1, max_rounds = 2, max_decay_pct = 100}}
        export = {{model_label = "TRIAL", destinations = ["{tmp_path}/channel"]}}
        """)
    assert (
        cli.main(["score", str(config_path), "--month", "202001"])
        == cli.EXIT_NOTHING_EXPORTED
    )
    assert cli.main(["run", str(config_path)]) == 0
    assert cli.main(["score", str(config_path), "--month", "202001"]) == 0
    assert (
        cli.main(["score", str(config_path), "--month", "202001", "--run-id", "?"]) != 0
    )
    assert cli.main(["report", str(config_path), "--top", "10"]) == 0

    for month in (201912, 202001):
        keys = customers_pdf.key_value[customers_pdf.p_codmes == month]
        exported_df = read_replica(spark, f"{tmp_path}/channel", "TRIAL", month)
        assert exported_df.count() == len(keys)
        assert {key for (key,) in collect_sorted_rows(exported_df, "coddoc")} <= {
            *keys,
            None,
        }
    assert spark.read.parquet(f"{tmp_path}/out/reports/top_customers").count() == 10


def test_auxiliary_cli_commands_write_outputs(spark, small_dir, tmp_path):
    scored_path, customers_path = (
        table_path(small_dir, name) for name in ("scored_rows", "customer_months")
    )
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/a.csv").write_text("p_codmes,key_value,edad\n201912,007,30\n")
    (tmp_path / "c.toml").write_text(
        f'input_path = "{customers_path}"\noutput_root = "{tmp_path}"\n'
    )
    out = str(tmp_path)
    changes_path = f"{tmp_path}/changes"
    args_by_output_dir = {
        "wide": [
            "ingest",
            f"{out}/inbox",
            f"{out}/deliveries",
            "--customers",
            f"{out}/wide",
        ],
        "checked/quarantine": ["validate", customers_path, f"{out}/checked"],
        "merged/table": ["merge", customers_path, f"{out}/merged"],
        "history/ranks": ["backfill", scored_path, f"{out}/history"],
        "replica/s3": ["republish", f"{out}/c.toml", scored_path, "--month", "201911"],
        "changes": [
            "diff",
            *[f"{out}/replica/s3/replica_EC_OMNICANAL_201911.txt"] * 2,
            changes_path,
        ],
        "top/table": ["follow", "top-customers", scored_path, f"{out}/top"],
    }
    for output_dir, args in args_by_output_dir.items():
        assert cli.main(args) == 0
        assert get_file_mtimes(tmp_path / output_dir)


def test_example_settings_match_defaults():
    example = read_settings(Path(__file__).parents[1] / "campaign.example.toml")
    assert example == Settings(example.input_path, example.output_root)
    assert example.locate("s3a://bucket/x") == "s3a://bucket/x"


@pytest.mark.parametrize(
    "line",
    [
        "sampling.fodls = 3",
        "sampling.test_share = 30",
        'training.families = ["forest"]',
        'paths.scored = "."',
    ],
)
def test_invalid_settings_are_rejected(tmp_path, line):
    config_path = tmp_path / "campaign.toml"
    config_path.write_text(f'input_path = "in"\noutput_root = "out"\n{line}\n')
    with pytest.raises(ValueError):
        read_settings(config_path)
