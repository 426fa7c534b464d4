"""Tests for reading labelled data and text files. All file contents are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F

from groveworks.datasets import FRAUD, IRIS
from groveworks.errors import InvalidInputError, MissingInputError
from groveworks.sources.csv_files import read_csv_inferred
from groveworks.sources.labelled import read_labelled
from groveworks.sources.synthetic import generate_synthetic_rows
from groveworks.sources.text_files import read_json_requests, read_lines
from tests.awkward_tables import FRAUD_HEADER, IRIS_HEADER
from tests.comparing import assert_rows_equal


def write_lines(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\n".join(lines).encode())
    return str(path)


def test_csv_columns_are_renamed_and_duplicate_rows_get_unique_keys(spark, tmp_path):
    header = f"note,target,{IRIS_HEADER.removesuffix(',target')}"
    csv_path = write_lines(
        tmp_path / "iris.csv", header, "x,2,5,3,1,0.5", "x,2,5,3,1,0.5", ",NA,4,,,"
    )
    df = read_labelled(spark, csv_path, IRIS)
    assert df.columns == [IRIS.key, *IRIS.numeric, IRIS.label]
    assert_rows_equal(
        df, [(1, 5, 3, 1, 0.5, 2), (2, 5, 3, 1, 0.5, 2), (3, 4, None, None, None, None)]
    )


def test_csv_preserves_existing_key_and_parses_float_formatted_integers(
    spark, tmp_path
):
    line = '77,1.5,3.0,,2,30,"a, ""b""",,foreign,1'
    df = read_labelled(
        spark, write_lines(tmp_path / "t.csv", f"txn_id,{FRAUD_HEADER}", line), FRAUD
    )
    assert_rows_equal(df, [(77, 1.5, 3, None, 2, 30, 'a, "b"', None, "foreign", 1)])


@pytest.mark.parametrize("line", ["5,3,oops,1,0", "5,3,1,1,0.5", "5,3,1"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_csv_line_raises(spark, tmp_path, configure, line, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    with pytest.raises(Exception, match="(?i)malformed"):
        read_labelled(
            spark, write_lines(tmp_path / "iris.csv", IRIS_HEADER, line), IRIS
        ).collect()


def test_missing_columns_are_reported(spark, tmp_path, awkward_data):
    with pytest.raises(InvalidInputError, match="sepal length"):
        read_labelled(spark, write_lines(tmp_path / "t.csv", FRAUD_HEADER), IRIS)
    with pytest.raises(InvalidInputError, match="sepal_length"):
        read_labelled(spark, f"{awkward_data}/card_txns.parquet", IRIS)


@pytest.mark.parametrize("name", ["absent.csv", "absent.parquet"])
def test_missing_input_raises_unless_synthetic_fallback_is_enabled(
    spark, tmp_path, name
):
    with pytest.raises(MissingInputError):
        read_labelled(spark, str(tmp_path / name), FRAUD)
    fallback_df = read_labelled(
        spark, str(tmp_path / name), FRAUD, synthetic_if_missing=True
    )
    assert_rows_equal(fallback_df, generate_synthetic_rows(spark, FRAUD))


def test_synthetic_rows_are_uniformly_distributed(spark):
    df = generate_synthetic_rows(spark, FRAUD)
    agg_exprs = [
        F.count("*"),
        F.min("age"),
        F.max("age"),
        F.avg("is_fraud"),
        F.corr("age", "hour"),
    ]
    count, min_age, max_age, fraud_rate, correlation = df.agg(*agg_exprs).first()
    assert count == 500
    assert 0 <= min_age < 5 and 95 < max_age < 100
    assert fraud_rate == pytest.approx(0.5, abs=0.08)
    assert correlation == pytest.approx(0, abs=0.15)
    assert_rows_equal(
        df.select("country").distinct(), [("type_A",), ("type_B",), ("type_C",)]
    )


def test_infers_csv_schema(spark, tmp_path):
    df = read_csv_inferred(
        spark, write_lines(tmp_path / "t.csv", "a,b,c", "1,1,1", "2,2.5,x")
    )
    assert df.dtypes == [("a", "int"), ("b", "double"), ("c", "string")]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    input_dir = tmp_path / "all exports"
    contents = {
        "large.csv": [f"line {n}" for n in range(2000)],
        "a b/100%+é.csv": ["x\r", "", "y"],
    }
    for name, lines in contents.items():
        write_lines(input_dir / name, *lines)
    (input_dir / "packed.csv.gz").write_bytes(gzip.compress(b"first\nsecond\n"))
    contents["packed.csv.gz"] = ["first", "second"]
    expected = [
        (name, *line)
        for name, lines in contents.items()
        for line in enumerate(lines, 1)
    ]
    assert_rows_equal(read_lines(spark, str(input_dir)), expected)


def test_read_lines_accepts_single_file(spark, tmp_path):
    assert_rows_equal(
        read_lines(spark, write_lines(tmp_path / "t.csv", "a")), [("t.csv", 1, "a")]
    )


def test_read_json_requests_returns_one_request_per_line(spark, tmp_path):
    requests_df = read_json_requests(
        spark, write_lines(tmp_path / "calls.json", "{}", "", "{}")
    )
    assert_rows_equal(
        requests_df.dropna().drop("received_at"), [(1, "{}"), (2, ""), (3, "{}")]
    )
