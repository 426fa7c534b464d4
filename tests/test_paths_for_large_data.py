"""Tests that plans return the same results on code paths used only for very large tables."""

import pytest

from groveworks import session
from groveworks.operators import joins, medians, scoring, splitting
from groveworks.plans.catalog import PLANS
from tests.comparing import PLAN_SQL, assert_matches_sql


@pytest.fixture(autouse=True)
def nothing_is_small(monkeypatch, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(medians, "MAX_BAND_VALUES", 0)
    monkeypatch.setattr(scoring, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(session, "MAX_FAN_IN", 2)
    monkeypatch.setattr(splitting, "_DIGITS_PER_PASS", 1)
    monkeypatch.setattr(splitting, "_BUCKETS_PER_PASS", 2)


@pytest.mark.parametrize(
    "name",
    [
        "alias_resolution",
        "best_vs_runner_up",
        "fraud_csv_ingest_stream",
        "fraud_csv_load",
        "fraud_flags_hourly_stream",
        "fraud_training_set",
        "model_version_listing",
        "replay_requests_by_live_version",
        "run_leaderboard",
        "saved_models_rescore",
        "serve_requests_stream",
    ],
)
def test_plan_matches_its_sql(spark, awkward_data, name):
    assert_matches_sql(PLANS[name](spark, awkward_data), PLAN_SQL[name], awkward_data)
