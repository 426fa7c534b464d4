"""Training jobs restarted after a crash reuse completed work and write no duplicate records."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from groveworks.datasets import FRAUD, IRIS, ForestParams
from groveworks.jobs.lifecycle import challenge_production, train_and_promote
from groveworks.jobs.sweeps import run_fraud_sweep
from groveworks.registry import Registry
from groveworks.sources.synthetic import generate_synthetic_rows
from groveworks.sources.tables import read_table
from tests.comparing import assert_rows_equal
from tests.crashing import crash_before_publishing

SMALL = ForestParams(3, 1)
LARGER = ForestParams(15, 4)
QUICK_IRIS = replace(IRIS, settings=(SMALL, LARGER))


@pytest.fixture
def samples(spark, awkward_data):
    return read_table(spark, awkward_data, IRIS.table)


def get_model_mtimes(root_dir):
    return {
        path: path.stat().st_mtime_ns for path in Path(root_dir).rglob("model.json")
    }


def test_promotion_recovers_from_a_crash_at_every_step(spark, samples, output):
    registry = Registry(spark, f"{output}/registry")
    mtime_snapshots = []
    for crash_point in ("/runs/", "/model_versions/", "/model_aliases/", "/summary/"):
        with crash_before_publishing(crash_point):
            train_and_promote(samples, QUICK_IRIS, registry, output)
        mtime_snapshots.append(get_model_mtimes(output))
    sweep, version = train_and_promote(samples, QUICK_IRIS, registry, output)

    assert mtime_snapshots == [get_model_mtimes(output)] * 4
    tables = ("experiments", "runs", "model_versions", "model_aliases")
    assert [registry.table(name).count() for name in tables] == [1, 2, 1, 1]
    assert registry.load_alias(IRIS.model_name)[:2] == (version, sweep.best.run_id)
    assert version == 1


@pytest.mark.parametrize("promoted", [True, False])
def test_challenger_is_always_registered(
    spark, awkward_data, samples, output, promoted
):
    # Version 3 has perfect accuracy, so it can only be tied. Version 4 always predicts class 1.
    champion = 4 if promoted else 3
    registry = Registry(spark, awkward_data).copy_to(f"{output}/registry")
    registry.set_alias(IRIS.model_name, "production", champion, "set-up")
    with crash_before_publishing("/outcome/"):
        challenge_production(samples, IRIS, LARGER, registry, output)
    outcome = challenge_production(samples, IRIS, LARGER, registry, output)

    versions = outcome["old_version", "new_version", "promoted", "production_version"]
    assert_rows_equal(
        versions, [(champion, 10, promoted, 10 if promoted else champion)]
    )
    assert registry.table("model_versions").filter(F.col("version") > 9).count() == 1


def test_sweep_scans_its_source_at_most_four_times(spark, output):
    df = generate_synthetic_rows(spark, FRAUD, 20_000)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source_df = df.mapInArrow(count_rows, df.schema)
    run_fraud_sweep(source_df, output, replace(FRAUD, settings=(SMALL, LARGER)))
    assert 20_000 <= rows_read.value <= 4 * 20_000
