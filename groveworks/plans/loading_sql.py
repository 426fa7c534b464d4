"""DuckDB reference queries for the plans in `loading`."""

from __future__ import annotations

from groveworks.plans.inputs_sql import PARSED_REQUESTS, MEASUREMENTS

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"

_SPLIT_LINES = rf"""(
    SELECT file_name, line_no,
        CASE WHEN regexp_full_match(text, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*') THEN list_transform(
            regexp_extract_all(',' || text, ',({_FIELD_PATTERN})', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        ) END AS fields
    FROM (SELECT *, regexp_replace(line, '\r$', '') AS text FROM csv_lines)
    WHERE text <> ''
)"""
_HEADERS = f"(SELECT file_name, fields AS header FROM {_SPLIT_LINES} WHERE line_no = 1)"
_DATA_LINES = f"(SELECT * FROM {_SPLIT_LINES} WHERE line_no <> 1)"


def _parse_lines(folder: str, columns: dict[str, str], headers: dict[str, str]) -> str:
    """Build a query that validates each data line in `folder` and casts `columns` if it is valid."""
    required_headers = [headers.get(name, name) for name in columns]
    invalid_conditions, select_exprs = [], []
    for (name, sql_type), header in zip(columns.items(), required_headers):
        text_expr = f"nullif(fields[list_position(header, '{header}')], '')"
        double_expr = f"try_cast({text_expr} AS DOUBLE)"
        if sql_type != "VARCHAR":
            invalid_conditions.append(
                f"NOT (regexp_full_match({text_expr}, {_DECIMAL_PATTERN}) AND isfinite({double_expr})"
                f" AND try_cast({double_expr} AS {sql_type}) IS NOT DISTINCT FROM {double_expr})"
            )
        value_expr = (
            text_expr
            if sql_type == "VARCHAR"
            else f"try_cast({double_expr} AS {sql_type})"
        )
        select_exprs.append(f"CASE WHEN status = 'ok' THEN {value_expr} END AS {name}")
    return f"""
        SELECT file_name, line_no,
            CASE WHEN header IS NULL OR NOT list_has_all(header, {required_headers}) THEN 'bad_header'
                WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_shape'
                WHEN {" OR ".join(invalid_conditions)} THEN 'bad_value'
                ELSE 'ok' END AS status,
            {", ".join(select_exprs)}
        FROM {_DATA_LINES} LEFT JOIN {_HEADERS} USING (file_name)
        WHERE starts_with(file_name, '{folder}/')
    """


FRAUD_CSV_LOAD = _parse_lines(
    "fraud",
    columns={
        "amount": "DOUBLE",
        "hour": "INT",
        "transaction_count_1h": "DOUBLE",
        "distance_from_home_km": "DOUBLE",
        "age": "DOUBLE",
        "merchant_category": "VARCHAR",
        "card_type": "VARCHAR",
        "country": "VARCHAR",
        "is_fraud": "INT",
    },
    headers={},
)

IRIS_CSV_LOAD = _parse_lines(
    "iris",
    columns={**dict.fromkeys(MEASUREMENTS.split(", "), "DOUBLE"), "target": "INT"},
    headers={
        name: f"{name.replace('_', ' ')} (cm)" for name in MEASUREMENTS.split(", ")
    },
)

CSV_SCHEMA_INFERENCE = f"""
    WITH headed AS (
        SELECT file_name, len(header) AS width, unnest(header) AS column_name,
            generate_subscripts(header, 1)::INT AS column_no
        FROM {_HEADERS}
    ), cells AS (
        SELECT headed.*, fields[column_no] AS value
        FROM headed LEFT JOIN {_DATA_LINES} AS data
            ON data.file_name = headed.file_name AND len(fields) = width
    )
    SELECT file_name, column_no, column_name,
        CASE WHEN bool_and(regexp_full_match(value, ' *[+-]?[0-9]{{1,18}} *')) THEN 'bigint'
            WHEN bool_or(value <> '' AND NOT regexp_full_match(value, {_DECIMAL_PATTERN})) THEN 'string'
            ELSE 'double' END AS inferred_type,
        count(value) AS row_count, count(*) FILTER (value = '') AS null_count
    FROM cells GROUP BY file_name, column_no, column_name
"""

REQUEST_VALIDATION = f"SELECT request_id, status, features FROM {PARSED_REQUESTS}"

IRIS_COMPLETE_ROWS = f"""
    SELECT sample_id, [{MEASUREMENTS}] AS features, target AS label FROM iris_samples
    WHERE target IS NOT NULL AND NOT isnan(sepal_length) AND NOT isnan(sepal_width)
        AND NOT isnan(petal_length) AND NOT isnan(petal_width)
"""

FRAUD_DATASET_PROFILE = """
    WITH counts AS (
        SELECT count(*) AS row_count, 8 AS feature_count,
            count(*) FILTER (
                isfinite(amount) AND hour IS NOT NULL AND isfinite(transaction_count_1h)
                AND isfinite(distance_from_home_km) AND isfinite(age)
                AND merchant_category || card_type || country IS NOT NULL
            ) AS complete_rows,
            count(*) FILTER (is_fraud IN (0, 1)) AS labelled_rows,
            count(*) FILTER (is_fraud = 1) AS fraud_rows
        FROM card_txns
    )
    SELECT *, fraud_rows / nullif(labelled_rows, 0) AS fraud_rate,
        printf('%.1f%%', round(1000 * fraud_rows / nullif(labelled_rows, 0)) / 10)
            AS fraud_rate_text
    FROM counts
"""

MERCHANT_PROFILE = """
    SELECT merchant_id, count(*) AS row_count,
        count(*) FILTER (is_fraud IN (0, 1)) AS labelled_rows,
        avg(is_fraud) FILTER (is_fraud IN (0, 1)) AS fraud_rate,
        count(*) FILTER (isfinite(amount) IS NOT TRUE) AS missing_amounts,
        median(amount) FILTER (isfinite(amount)) AS median_amount
    FROM card_txns GROUP BY merchant_id
"""
