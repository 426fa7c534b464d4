"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from groveworks.plans import streams
from groveworks.plans.catalog import PLANS


@pytest.fixture
def explain(spark, awkward_data, plans_behind):
    return lambda name: plans_behind(PLANS[name](spark, awkward_data))


def test_scans_use_predicate_pushdown_and_column_pruning(explain):
    plan = explain("confusion_counts")
    assert re.search(r"PushedFilters: .*EqualTo\(split,test\)", plan)
    assert "probability" not in re.search("ReadSchema: .*", plan)[0]
    assert "note" not in re.search("ReadSchema: .*", explain("standardize_iris"))[0]


@pytest.mark.parametrize("name", ["riskiest_txns_per_day", "experiment_top_two"])
def test_top_n_applies_partial_limit_before_shuffle(explain, name):
    assert re.search(r"row_number\(\), \d+, Partial", explain(name))


def test_exact_auc_scans_once_and_range_partitions_by_run_and_score(explain):
    plan = explain("roc_auc")
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == 1
    assert re.search(r"rangepartitioning\(run_id.*score", plan)


def test_model_comparison_uses_one_scan_and_one_python_udf_pass(explain):
    plan = explain("production_vs_staging")
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == 1
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.MULTILINE)) == 1
