"""Test that approximate and sampled plans stay within their documented error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from groveworks.datasets import FRAUD
from groveworks.operators.splitting import is_test
from groveworks.plans import features, metrics, production
from groveworks.plans.metrics_sql import ROC_AUC
from groveworks.plans.production_sql import PRODUCTION_IRIS_REPORT
from groveworks.sources.tables import read_table
from tests.comparing import collect_rows, run_sql


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approximate_medians(spark, data_dir):
    estimates = features.approximate_medians(spark, data_dir).collect()
    assert sorted(row.feature for row in estimates) == sorted(FRAUD.numeric)
    for feature, value_count, median in estimates:
        sql = f"SELECT {feature} FROM card_txns WHERE is_fraud IN (0, 1) AND isfinite({feature})"
        values = run_sql(sql, data_dir)[feature].to_pylist()
        assert value_count == len(values)
        assert sum(value < median for value in values) <= 0.501 * value_count + 1
        assert sum(value > median for value in values) <= 0.501 * value_count + 1


def test_approximate_split_is_stratified_by_class_and_otherwise_unbiased(
    spark, data_dir
):
    labelled_df = FRAUD.labelled(read_table(spark, data_dir, FRAUD.table))
    split_df = features.split_stratified_approximate(spark, data_dir).drop("is_fraud")
    assert split_df.count() == labelled_df.count()

    def count_by_group(group_col):
        grouped = labelled_df.join(split_df, "txn_id").groupBy(group_col)
        return [
            row[1:]
            for row in grouped.agg(F.count("*"), F.count_if(is_test())).collect()
        ]

    for row_count, test_count in count_by_group("is_fraud"):
        assert abs(test_count - row_count / 5) <= 0.002 * row_count + 1
    for row_count, test_count in count_by_group("merchant_id") + count_by_group(
        F.month("txn_time")
    ):
        assert abs(
            test_count - row_count / 5
        ) <= 0.002 * row_count + 2 + 2.5 * math.sqrt(row_count)


def test_approximate_roc_auc(spark, data_dir):
    estimates = sorted(collect_rows(metrics.roc_auc_approximate(spark, data_dir)))
    exact_rows = sorted(collect_rows(run_sql(ROC_AUC, data_dir)))
    assert estimates == [pytest.approx(row, abs=0.005) for row in exact_rows]


def test_sampled_accuracy(spark, data_dir):
    sql = f"SELECT support, accuracy FROM ({PRODUCTION_IRIS_REPORT}) WHERE line = 'macro avg'"
    [(row_count, accuracy)] = collect_rows(run_sql(sql, data_dir))
    [estimate] = production.production_accuracy_sampled(spark, data_dir).collect()
    assert (estimate.row_count, estimate.sample_rows) == (
        row_count,
        math.ceil(row_count / 5),
    )
    assert estimate.accuracy == estimate.correct_rows / estimate.sample_rows
    assert estimate.accuracy == pytest.approx(
        accuracy, abs=2 / math.sqrt(estimate.sample_rows)
    )
