"""Test the corpus queries on the supplied tables against reference SQL and ground-truth labels."""

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from groveworks.llm import queries, queries_sql
from groveworks.llm.tables import SCHEMAS, read_corpus_table
from tests.comparing import assert_rows_equal, collect_rows


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(queries.url_verdicts, queries_sql.URL_RULE_MATCHES, id="urls"),
        pytest.param(queries.quality_verdicts, queries_sql.BASE_QUALITY, id="quality"),
        pytest.param(
            queries.language_model_scores, queries_sql.UNIGRAM_SCORES, id="scores"
        ),
    ],
)
def test_leading_columns_match_reference_sql(spark, small_data, query, sql):
    expected = run_sql(sql, small_data)
    result_df = query(spark, small_data)
    actual_df = result_df.select(result_df.columns[: expected.num_columns])
    assert (
        actual_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows_equal(actual_df, collect_rows(expected))


def test_quality_verdicts_agree_with_holdout_labels(spark, large_data, tmp_path):
    labels_df = read_corpus_table(spark, large_data, "labels")
    labels_df.where("doc_id % 4 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large_data}/documents.parquet")
    verdicts_df = queries.quality_verdicts(spark, str(tmp_path))
    verdicts_df = verdicts_df.where("doc_id % 4 = 0 AND NOT base_failed")
    grouped_by_label = verdicts_df.join(labels_df, "doc_id").groupBy(
        F.expr("quality = 1 AND toxic = 0")
    )
    pass_rates = dict(
        grouped_by_label.agg(F.avg(F.col("kept").cast("double"))).collect()
    )
    assert pass_rates[True] > 0.99 and pass_rates[False] < 0.05


def test_finds_all_verbatim_benchmark_matches(spark, medium_data):
    sql = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    verbatim_matches = set(collect_rows(run_sql(sql, medium_data)))
    matches = set(
        collect_rows(
            queries.benchmark_matches(spark, medium_data).select("doc_id", "item_id")
        )
    )
    assert (
        verbatim_matches
        and verbatim_matches <= matches
        and len(matches) < 1.2 * len(verbatim_matches)
    )
