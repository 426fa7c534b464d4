"""Schema definitions for the tables that the library reads."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def as_struct(schema: StructType | str) -> StructType:
    """Return `schema` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


_TRANSACTION_FIELDS = {
    "merchant_id": BIGINT,
    "txn_time": TIMESTAMP,
    "amount": DOUBLE,
    "hour": INT,
    "transaction_count_1h": DOUBLE,
    "distance_from_home_km": DOUBLE,
    "age": DOUBLE,
    "merchant_category": STRING,
    "card_type": STRING,
    "country": STRING,
}
# Labelled card transactions, one per `txn_id`. A label other than 0 or 1 is not yet confirmed.
CARD_TXNS = struct(txn_id=BIGINT, **_TRANSACTION_FIELDS, is_fraud=INT)
# Transactions to be scored. May contain late-arriving or duplicate rows.
INCOMING_TXNS = struct(txn_id=BIGINT, received_at=TIMESTAMP, **_TRANSACTION_FIELDS)

# Labelled flower measurements in cm, one per `sample_id`. The string columns are not features.
IRIS_SAMPLES = struct(
    sample_id=BIGINT,
    sepal_length=DOUBLE,
    sepal_width=DOUBLE,
    petal_length=DOUBLE,
    petal_width=DOUBLE,
    target=INT,
    site=STRING,
    note=STRING,
)
# Raw scoring requests, possibly with duplicates. `body` is expected to be a JSON object.
IRIS_REQUESTS = struct(request_id=BIGINT, received_at=TIMESTAMP, body=STRING)
REQUEST_PREDICTIONS = struct(
    request_id=BIGINT,
    accepted=BooleanType(),
    version=BIGINT,
    prediction=INT,
    class_name=STRING,
    probability=ArrayType(DOUBLE),
)
# Stored scoring responses. `body` is only retained for rejected requests.
RESPONSES = StructType(
    [*REQUEST_PREDICTIONS, *struct(received_at=TIMESTAMP, status=STRING, body=STRING)]
)

# CSV exports, one row per line. Line 1 of a file is its header.
CSV_LINES = struct(file_name=STRING, line_no=BIGINT, line=STRING)
VALIDATED_LINES = struct(file_name=STRING, line_no=BIGINT, status=STRING, line=STRING)

# Feature vectors that are too wide to have a column per feature.
EMBEDDINGS = struct(vec_id=BIGINT, embedding=ArrayType(FloatType()), label=INT)

# Imported forest models, one per run. See `FeatureSlot` and `ForestModel` for field details.
SLOT = struct(feature=STRING, level=STRING, fill=DOUBLE, mean=DOUBLE, scale=DOUBLE)
_NODE_FIELDS = {
    "slot": INT,
    "threshold": DOUBLE,
    "low": INT,
    "high": INT,
    "shares": ArrayType(DOUBLE),
}
FOREST_NODES = struct(tree=INT, node=INT, **_NODE_FIELDS)
SAVED_MODELS = struct(
    run_id=STRING,
    dataset=STRING,
    slots=ArrayType(SLOT),
    trees=ArrayType(ArrayType(struct(**_NODE_FIELDS))),
)

# Named groups of runs, each with the model name that its runs are registered under.
EXPERIMENTS = struct(experiment=STRING, model_name=STRING)
# One record per training run. Here and below, `seq` is the sequence number that orders events.
RUNS = struct(
    run_id=STRING,
    seq=BIGINT,
    experiment=STRING,
    run_name=STRING,
    started_at=TIMESTAMP,
    n_estimators=INT,
    max_depth=INT,
    min_samples_split=INT,
    class_weight=STRING,
    accuracy=DOUBLE,
    train_acc=DOUBLE,
)
# Log entries not yet merged into `runs`, one parameter or metric per row.
RUN_LOGS = struct(
    seq=BIGINT,
    run_id=STRING,
    experiment=STRING,
    logged_at=TIMESTAMP,
    field=STRING,
    param_value=STRING,
    metric_value=DOUBLE,
)
# Runs registered under a model name, with versions numbered per model.
MODEL_VERSIONS = struct(
    seq=BIGINT, model_name=STRING, version=BIGINT, run_id=STRING, model_uri=STRING
)
# Alias change log. May contain late-arriving or duplicate rows; the highest `seq` is current.
MODEL_ALIASES = struct(
    seq=BIGINT, model_name=STRING, alias=STRING, version=BIGINT, set_at=TIMESTAMP
)
# Each run's predictions on its own data. Runs in the same experiment share `row_id` values.
RUN_PREDICTIONS = struct(
    run_id=STRING,
    row_id=BIGINT,
    split=STRING,
    label=INT,
    prediction=INT,
    probability=ArrayType(DOUBLE),
    logged_at=TIMESTAMP,
)

TABLES = {
    "card_txns": CARD_TXNS,
    "incoming_txns": INCOMING_TXNS,
    "iris_samples": IRIS_SAMPLES,
    "iris_requests": IRIS_REQUESTS,
    "csv_lines": CSV_LINES,
    "embeddings": EMBEDDINGS,
    "saved_models": SAVED_MODELS,
    "experiments": EXPERIMENTS,
    "runs": RUNS,
    "run_logs": RUN_LOGS,
    "model_versions": MODEL_VERSIONS,
    "model_aliases": MODEL_ALIASES,
    "run_predictions": RUN_PREDICTIONS,
}
