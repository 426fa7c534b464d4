"""Schemas and a reader for the tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groveworks.sources import files
from groveworks.sources.tables import table_location

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality long, toxic long",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with the schema declared in `SCHEMAS`."""
    location = files.required(spark, table_location(data_dir, name))
    return spark.read.schema(SCHEMAS[name]).parquet(location)
