"""Test the physical plans, skew handling and fault tolerance of the corpus operators."""

import re

import pytest
from pyspark.sql import functions as F

from groveworks.llm import frames
from groveworks.llm.line_dedup import drop_repeated_lines
from groveworks.llm.packing import pack_documents
from groveworks.llm.quality_rules import keep_good_documents
from groveworks.llm.suffix_index import SuffixIndex
from groveworks.llm.token_counts import count_tokens
from groveworks.llm.url_filter import classify_urls
from tests.comparing import assert_rows_equal
from tests.crashing import crash_before_publishing, fail_first_task_attempt
from tests.llm.corpora import documents, requires_vocabularies, generate_text


@pytest.fixture
def docs(spark):
    return documents(spark, [(n, generate_text(n % 20, 80)) for n in range(30)]).select(
        "doc_id", "text"
    )


def test_line_dedup_and_url_filter_avoid_python_udfs_and_cross_joins(
    docs, plans_behind
):
    pages_df = docs.selectExpr("text AS url", "doc_id > 9 AS bad")
    plans = plans_behind(drop_repeated_lines(docs)) + plans_behind(
        classify_urls(pages_df, pages_df)
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans)


@requires_vocabularies
@pytest.mark.parametrize("operator", [keep_good_documents, count_tokens])
def test_text_metrics_use_one_arrow_eval_and_no_shuffle(docs, plans_behind, operator):
    nodes = re.findall(r"^\(\d+\) (\w+)", plans_behind(operator(docs)), re.MULTILINE)
    assert nodes.count("ArrowEvalPython") == 1 and "Exchange" not in nodes


def test_index_batch_shuffles_once_and_recovers_from_crash(
    spark, docs, plans_behind, output
):
    index = SuffixIndex(spark, output, buckets=2)
    index.add("first", docs.where("doc_id < 10"))
    index.add("second", docs.where("doc_id BETWEEN 10 AND 19"))
    with crash_before_publishing("state-0*3"):
        index.add("third", docs.where("doc_id >= 20"))
    index = SuffixIndex(spark, output)
    assert index.matches().count() == 0

    plans_behind(docs)
    index.add("third", docs.where("doc_id >= 20"))
    nodes = re.findall(r"^\(\d+\) (\w+)", plans_behind(docs), re.MULTILINE)
    assert nodes.count("Exchange") == nodes.count("SortMergeJoin") == 1
    matched_ids_df = index.matches().select("doc.doc_id").distinct()
    assert_rows_equal(matched_ids_df, zip([*range(10), *range(20, 30)]))


def test_group_totals_spread_hot_key_across_tasks(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(1000).withColumn("key", F.least("id", F.lit(100)))
    totals_df = frames.with_group_totals(
        skewed_df, ["key"], ["id"], size=(F.sum, F.lit(1))
    )
    hot_key_df = totals_df.withColumn("task", F.spark_partition_id()).where("key = 100")
    sizes = [size for size, _ in hot_key_df.select("size", "task").distinct().collect()]
    assert len(sizes) > 1 and set(sizes) == {900}


@requires_vocabularies
def test_packing_is_deterministic_across_task_retries(docs):
    assert_rows_equal(
        fail_first_task_attempt(pack_documents(docs)), pack_documents(docs)
    )
