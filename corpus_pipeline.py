"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve the input columns. Empty input produces empty output at every stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groveworks.llm.decontamination import drop_contaminated
from groveworks.llm.jaccard_join import drop_near_duplicates
from groveworks.llm.line_dedup import drop_repeated_lines
from groveworks.llm.packing import pack_documents
from groveworks.llm.quality_rules import keep_good_documents
from groveworks.llm.queries import build_block_list
from groveworks.llm.tables import read_corpus_table
from groveworks.session import build_session, repartition_if_small, resolve_output_dir
from groveworks.sources import files


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the latest quality policy, including null and empty texts."""
    return keep_good_documents(
        repartition_if_small(docs), blocked=build_block_list(docs, sf_dir)
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line spans, keeping the first occurrence, and drop documents left blank.

    `n_chars` is recomputed for modified texts. All other rows, including those with null or empty
    text, pass through unchanged.
    """
    metadata = F.struct("*").dropFields("text").alias("others")
    deduped_df = drop_repeated_lines(docs.select("doc_id", "text", metadata))
    is_modified = F.col("n_removed_lines") > 0
    columns = {name: F.col("others").getField(name) for name in docs.columns}
    columns["text"] = F.col("text")
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_modified, F.length("text")).otherwise(
            columns["n_chars"]
        )
    filtered_df = deduped_df.filter(~is_modified | F.col("text").rlike(r"\S"))
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    A document with no words forms its own cluster.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into packed sequence segments with their IDs. Null text is one token."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", keep_one_of_each_class),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply `STAGES` to the documents in `sf_dir` and return the packed segments.

    Each stage is written atomically as Parquet to `<output>/<name>` and read back as input to the
    next. Rerunning with the same `output` resumes after the last completed stage.
    """
    output = resolve_output_dir(spark, output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = f"{output}/{name}"
        if not files.exists(spark, output_path):
            with files.staging(spark, output_path) as staging_path:
                stage(spark, docs, sf_dir).write.parquet(staging_path)
                files.move(spark, staging_path, output_path)
        docs = spark.read.parquet(output_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents, labels, benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the stages; reuse it to resume"
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    run(spark, args.data, args.output)
    for name, _ in STAGES:
        print(f"{name}: {spark.read.parquet(f'{args.output}/{name}').count():,} rows")


if __name__ == "__main__":
    main()
