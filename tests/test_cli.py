"""Test the CLI end to end, from raw files to predictions. All file contents are synthetic."""

import random
from dataclasses import replace
from unittest.mock import Mock

import pytest

from groveworks import cli
from groveworks.datasets import (
    DATASETS,
    NORMAL_EXAMPLE,
    FRAUD,
    SUSPICIOUS_EXAMPLE,
    ForestParams,
)
from groveworks.operators.runs import aggregate_run_logs
from groveworks.plans.catalog import PLANS
from groveworks.plans.production_sql import SCORE_INCOMING_TXNS, SERVE_REQUESTS_BATCH
from groveworks.plans.tracking_sql import RUN_LEADERBOARD
from groveworks.registry import Registry
from groveworks.sources.schemas import REQUEST_PREDICTIONS
from groveworks.sources.tables import read_output
from tests.awkward_tables import IRIS_HEADER, body
from tests.comparing import assert_matches_sql, assert_rows_equal


@pytest.fixture
def groveworks(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test session, sweeps two small forests and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    for name, dataset in DATASETS.items():
        small_sweep_dataset = replace(
            dataset, settings=(ForestParams(1, 1), ForestParams(9, 3))
        )
        monkeypatch.setitem(DATASETS, name, small_sweep_dataset)

    def run_command(command, status=0):
        assert cli.main(command.split()) == status
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def exports(tmp_path):
    """Write two CSV files of separable iris samples, with all features of class `c` near `3 * c`."""
    rng = random.Random(8)
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for name in ("a.csv", "b.csv"):
        rows = [
            [*(n % 3 * 3 + rng.random() for _ in range(4)), n % 3] for n in range(45)
        ]
        lines = [IRIS_HEADER, *(",".join(map(str, row)) for row in rows), "cut,off"]
        (export_dir / name).write_text("\n".join(lines))
    return export_dir


def test_model_lifecycle(spark, groveworks, exports, tmp_path):
    registry_arg = f"--registry {tmp_path}/registry"
    input_arg = f"--input {tmp_path}/loaded/accepted"
    assert "bad_shape" in groveworks(
        f"ingest iris --input {exports} --output {tmp_path}/loaded"
    )
    groveworks(f"promote iris {input_arg} {registry_arg} --output {tmp_path}/first")
    leaderboard = groveworks(f"runs iris {registry_arg}")
    assert leaderboard.index("n9_d3") < leaderboard.index("n1_d1")
    model_arg = "--model models:/iris_classifier@production"
    assert "versicolor" in groveworks(
        f"evaluate iris {input_arg} {model_arg} {registry_arg}"
    )
    assert "rolled_back" in groveworks(
        f"rollback iris {input_arg} {registry_arg} --output {tmp_path}/r"
    )

    requests_path = tmp_path / "calls.json"
    requests_path.write_text(
        "\n".join([body(0, 0, 0, 0), body(6, 6, 6), body(6, 6, 6, 6)])
    )
    groveworks(
        f"serve --input {requests_path} --json-lines {registry_arg} --output {tmp_path}/served"
    )
    responses_df = read_output(spark, f"{tmp_path}/served/responses")
    expected = [(1, 1, "setosa"), (2, 1, None), (3, 1, "virginica")]
    assert_rows_equal(responses_df["request_id", "version", "class_name"], expected)

    groveworks(
        f"challenge iris {input_arg} --setting n1_d1 {registry_arg} --output {tmp_path}/weak"
    )
    assert not read_output(spark, f"{tmp_path}/weak/outcome").first().promoted
    weak_run_id = (
        read_output(spark, f"{tmp_path}/first/summary")
        .filter("NOT is_best")
        .first()
        .run_id
    )
    groveworks(f"register iris --run-id {weak_run_id} {registry_arg}")
    groveworks(f"alias iris --alias staging --version 5 {registry_arg}", status=1)
    groveworks(f"alias iris --alias staging --version 4 {registry_arg}")
    assert weak_run_id in groveworks(f"status iris --alias staging {registry_arg}")


def test_sweep_fails_on_missing_input_unless_synthetic_fallback_is_enabled(
    groveworks, output, caplog
):
    command = f"sweep fraud --input {output}/absent.csv --output {output}"
    groveworks(command, status=1)
    assert "no input at" in caplog.text
    assert "n9_d3" in groveworks(f"{command} --synthetic-if-missing")
    assert "500 rows, 8 features" in caplog.text


def test_ingest_stream_loads_each_csv_file_once(spark, groveworks, exports, output):
    command = f"ingest-stream iris --input {exports} --output {output}"
    groveworks(command)
    (exports / "c.csv").write_text(f"{IRIS_HEADER}\r\n1,2,3,4,0\r\n")
    groveworks(command)
    counts_df = read_output(spark, f"{output}/files")[
        "file_name", "accepted_rows", "rejected_rows"
    ]
    assert_rows_equal(counts_df, [("a.csv", 45, 1), ("b.csv", 45, 1), ("c.csv", 1, 0)])


def test_promote_stream_retrains_on_new_data(groveworks, awkward_data, output):
    path_args = (
        f"--input {awkward_data}/iris_samples.parquet --registry {output}/registry"
    )
    assert "n9_d3" in groveworks(f"promote-stream iris {path_args} --output {output}")


@pytest.mark.parametrize("command", ["serve", "serve-stream"])
def test_serve_output_matches_reference_sql(
    spark, groveworks, awkward_data, output, command
):
    path_args = (
        f"--input {awkward_data}/iris_requests.parquet --registry {awkward_data}"
    )
    groveworks(f"{command} {path_args} --output {output}")
    responses_df = read_output(spark, f"{output}/responses")[REQUEST_PREDICTIONS.names]
    assert_matches_sql(responses_df, SERVE_REQUESTS_BATCH, awkward_data)


@pytest.mark.parametrize("command", ["score", "score-stream"])
def test_score_output_matches_reference_sql(
    spark, groveworks, awkward_data, output, command
):
    path_args = (
        f"--input {awkward_data}/incoming_txns.parquet --registry {awkward_data}"
    )
    groveworks(f"{command} {path_args} --output {output}")
    scores_df = spark.read.parquet(f"{output}/scores").drop("edition", "part")
    assert_matches_sql(scores_df, SCORE_INCOMING_TXNS, awkward_data)


def test_score_accepts_csv_without_labels_or_keys(
    spark, groveworks, small_data, tmp_path
):
    lines = [FRAUD.features, SUSPICIOUS_EXAMPLE, NORMAL_EXAMPLE, NORMAL_EXAMPLE]
    (tmp_path / "new.csv").write_text(
        "\n".join(",".join(map(str, line)) for line in lines)
    )
    groveworks(
        f"score --input {tmp_path}/new.csv --registry {small_data} --output {tmp_path}/out"
    )
    scores_df = read_output(spark, f"{tmp_path}/out/scores")["txn_id", "label_text"]
    assert_rows_equal(scores_df, [(1, "fraud"), (2, "normal"), (3, "normal")])


def test_serve_stream_processes_json_lines_files_incrementally(
    spark, groveworks, small_data, tmp_path, output
):
    (requests_dir := tmp_path / "calls").mkdir()
    payloads_by_file = {
        "a": [body(5, 3.4, 1.5, 0.2), "{"],
        "b": [body(6.8, 3, 5.8, 2.2)],
    }
    for name, payloads in payloads_by_file.items():
        (requests_dir / name).write_text("\n".join(payloads))
        path_args = f"--input {requests_dir} --registry {small_data} --output {output}"
        groveworks(f"serve-stream --json-lines {path_args}")
    responses_df = read_output(spark, f"{output}/responses")["request_id", "class_name"]
    assert_rows_equal(
        responses_df, [(1, "setosa"), (2, None), (10**12 + 1, "virginica")]
    )


def test_promote_infers_features_from_numeric_columns(
    spark, groveworks, tmp_path, output
):
    lines = [f"5,note {n},{'NA' if n < 10 else n % 3},{n % 3}" for n in range(110)]
    header = "petal width (cm),note,stem (m.m),target"
    (tmp_path / "own.csv").write_text("\n".join([header, *lines]))
    options = (
        f"--infer-features --max-bins 8 --registry {output}/registry --output {output}"
    )
    groveworks(f"promote iris --input {tmp_path}/own.csv {options}")
    model = Registry(spark, f"{output}/registry").load_alias("iris_classifier").model
    assert [slot.feature for slot in model.preparation.slots] == [
        "petal_width",
        "stem_m_m_",
    ]
    assert (model.learner["rows"], model.learner["max_bins"]) == (80, 8)
    assert (
        read_output(spark, f"{output}/summary").filter("is_best").first().accuracy == 1
    )


def test_logs_parameters_and_metrics_by_name(spark, groveworks, output):
    command = f"log iris --run-id trial --registry {output}"
    groveworks(
        f"{command} --param n_estimators=50 --param note=a=b --metric accuracy=0.5"
    )
    assert "a=b" in groveworks(f"{command} --metric accuracy=0.75")
    runs_df = aggregate_run_logs(Registry(spark, output).table("run_logs"))
    assert_rows_equal(
        runs_df["run_id", "n_estimators", "accuracy"], [("trial", 50, 0.75)]
    )


def test_lists_and_runs_plans(spark, groveworks, awkward_data, output):
    assert [
        line.partition(": ")[0] for line in groveworks("plans").splitlines()
    ] == list(PLANS)
    groveworks(f"run run_leaderboard --data {awkward_data} --output {output}")
    assert_matches_sql(
        read_output(spark, f"{output}/result"), RUN_LEADERBOARD, awkward_data
    )


def test_passes_spark_conf_to_session_builder(spark, groveworks, monkeypatch, output):
    build_session = Mock(return_value=spark)
    monkeypatch.setattr(cli, "build_session", build_session)
    groveworks(f"status iris --registry {output} --conf a.b=1 --conf c=-Dx=y", status=1)
    assert build_session.call_args.kwargs["settings"] == {"a.b": "1", "c": "-Dx=y"}


def test_unknown_setting_error_lists_valid_settings(groveworks, awkward_data, caplog):
    path_args = f"--input unused --registry {awkward_data} --output unused"
    groveworks(f"challenge iris --setting n7_d7 {path_args}", status=1)
    assert "n9_d3" in caplog.text
