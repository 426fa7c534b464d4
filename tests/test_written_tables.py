"""Tests for the output tables of batch plans. Each plan runs twice to check idempotency."""

import os

import pytest
from pyspark.sql import functions as F

from groveworks.datasets import FRAUD
from groveworks.operators.preparation import Preparation
from groveworks.plans import features, loading, production
from groveworks.sources.tables import read_output, read_table
from tests.comparing import assert_rows_equal


@pytest.fixture
def run_twice(spark, awkward_data, output):
    def run(plan):
        plan(spark, awkward_data, output)
        return plan(spark, awkward_data, output)

    return run


@pytest.fixture
def stored(spark, output):
    return lambda name: read_output(spark, f"{output}/{name}")


@pytest.fixture
def source(spark, awkward_data):
    return lambda name: read_table(spark, awkward_data, name)


def test_csv_lines_are_parsed_or_quarantined_with_raw_text(run_twice, stored, source):
    lines = run_twice(loading.fraud_csv_load)
    assert_rows_equal(stored("accepted")[lines.columns], lines.filter("status = 'ok'"))
    rejected = lines.filter("status <> 'ok'").join(
        source("csv_lines"), ["file_name", "line_no"]
    )
    columns = ["file_name", "line_no", "status", "line"]
    assert_rows_equal(stored("quarantine")[columns], rejected[columns])


def test_invalid_requests_are_quarantined_with_their_bodies(run_twice, stored, source):
    validated = run_twice(loading.request_validation)
    assert_rows_equal(
        stored("accepted")[validated.columns], validated.filter("status = 'ok'")
    )
    rejected = validated.filter("status <> 'ok'").join(
        source("iris_requests"), "request_id"
    )
    columns = ["request_id", "status", "body"]
    assert_rows_equal(stored("quarantine")[columns], rejected[columns].distinct())


def test_serving_writes_responses_and_quarantine(run_twice, stored, source):
    responses = run_twice(production.serve_requests_batch)
    assert_rows_equal(stored("responses")[responses.columns], responses)
    rejected = source("iris_requests").join(
        responses.filter("NOT accepted"), "request_id", "semi"
    )
    assert_rows_equal(stored("quarantine")[rejected.columns], rejected)


def test_each_transaction_is_scored_once(spark, run_twice, source, output):
    run_twice(production.score_incoming_txns)
    assert os.listdir(f"{output}/scores") == ["edition=000001"]
    scores = spark.read.parquet(f"{output}/scores")
    assert_rows_equal(
        scores[["txn_id"]], source("incoming_txns")[["txn_id"]].distinct()
    )


def test_train_test_split_keeps_all_columns(run_twice, stored, source):
    assignments = run_twice(features.split_stratified).select("txn_id", "split")
    expected = source("card_txns").join(assignments, "txn_id")
    for split_name in ("train", "test"):
        assert_rows_equal(
            stored(split_name), expected.filter(F.col("split") == split_name)
        )


def test_saved_preparation_reproduces_training_set_features(
    spark, run_twice, stored, source, output
):
    run_twice(features.fraud_training_set)
    vector = Preparation.load(spark, f"{output}/preparation").vector()
    written = stored("train").union(stored("test")).select("txn_id", "features")
    assert_rows_equal(
        written, FRAUD.labelled(source("card_txns")).select("txn_id", vector)
    )
