"""Subqueries shared by the DuckDB reference queries."""

from __future__ import annotations

MEASUREMENTS = "sepal_length, sepal_width, petal_length, petal_width"
FLOWER_NAMES = "['setosa', 'versicolor', 'virginica']"

LABELLED_TXNS = "(SELECT * FROM card_txns WHERE is_fraud IN (0, 1))"

DISTINCT_INCOMING = "(SELECT DISTINCT * FROM incoming_txns)"

VALID_SAMPLES = """(
    SELECT * FROM iris_samples
    WHERE target IN (0, 1, 2) AND isfinite(sepal_length) AND isfinite(sepal_width)
        AND isfinite(petal_length) AND isfinite(petal_width)
)"""

TEST_PREDICTIONS = """(
    SELECT DISTINCT run_id, row_id, label, prediction, logged_at FROM run_predictions
    WHERE split = 'test' AND label IS NOT NULL AND prediction IS NOT NULL
)"""

RANKED_RUNS = """(
    SELECT *,
        row_number() OVER (PARTITION BY experiment ORDER BY accuracy DESC, seq)::INT AS rank_no
    FROM runs WHERE isfinite(accuracy)
)"""

CURRENT_ALIASES = """(
    SELECT model_name, alias, version, seq, set_at FROM model_aliases
    QUALIFY row_number() OVER (PARTITION BY model_name, alias ORDER BY seq DESC) = 1
)"""

# DuckDB's JSON parser accepts NaN, infinities and trailing commas, so reject them explicitly.
PARSED_REQUESTS = r"""(
    WITH objects AS (
        SELECT request_id, CASE WHEN regexp_matches(body, '^\s*\{') AND json_valid(body)
            AND NOT regexp_matches(
                regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
            ) THEN body END AS body
        FROM (SELECT DISTINCT request_id, body FROM iris_requests)
    ), fields AS (
        SELECT request_id, list_position(
                ['sepal_length', 'sepal_width', 'petal_length', 'petal_width'], field.key
            ) AS place,
            CASE WHEN regexp_matches(field.value::VARCHAR, '^-?[0-9]')
                THEN try_cast(field.value::VARCHAR AS DOUBLE) END AS number
        FROM objects, json_each(body) AS field
        WHERE place IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY request_id, place ORDER BY field.id DESC) = 1
    )
    SELECT request_id,
        CASE WHEN body IS NULL THEN 'not_object'
            WHEN count(place) < 4 THEN 'missing_field'
            WHEN count(*) FILTER (isfinite(number)) < 4 THEN 'not_number'
            ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN list(number ORDER BY place) END AS features
    FROM objects LEFT JOIN fields USING (request_id)
    GROUP BY request_id, body
)"""

VALID_REQUESTS = f"""(
    SELECT request_id, features[1] AS sepal_length, features[2] AS sepal_width,
        features[3] AS petal_length, features[4] AS petal_width
    FROM {PARSED_REQUESTS} WHERE status = 'ok'
)"""

# Maps from feature name to value, in the format that `score_rows` expects.
TXN_FEATURES = """
    MAP {'amount': amount, 'hour': hour::DOUBLE, 'transaction_count_1h': transaction_count_1h,
        'distance_from_home_km': distance_from_home_km, 'age': age} AS numbers,
    MAP {'merchant_category': merchant_category, 'card_type': card_type,
        'country': country} AS texts
"""
FLOWER_FEATURES = """
    MAP {'sepal_length': sepal_length, 'sepal_width': sepal_width, 'petal_length': petal_length,
        'petal_width': petal_width} AS numbers,
    MAP {}::MAP(VARCHAR, VARCHAR) AS texts
"""


def resolve_alias(model_name: str, alias: str = "production") -> str:
    """Build a subquery that resolves a model alias to its `version` and `run_id`."""
    return f"""(
        SELECT version, run_id
        FROM {CURRENT_ALIASES} JOIN model_versions USING (model_name, version)
        WHERE model_name = '{model_name}' AND alias = '{alias}'
    )"""


def score_rows(rows: str, features: str) -> str:
    """Build a subquery that adds `probability` and `prediction` from each row's `run_id` model."""
    return f"""(
        WITH RECURSIVE numbered AS MATERIALIZED (
            SELECT row_number() OVER () AS row_no, *, {features} FROM {rows}
        ), slots AS (
            SELECT run_id, generate_subscripts(slots, 1) - 1 AS slot, unnest(slots, max_depth := 2)
            FROM saved_models
        ), trees AS (
            SELECT run_id, generate_subscripts(trees, 1) AS tree, unnest(trees) AS nodes
            FROM saved_models
        ), nodes AS MATERIALIZED (
            SELECT *, row_number() OVER (ORDER BY run_id, tree, node) AS node_id FROM (
                SELECT run_id, tree, generate_subscripts(nodes, 1) - 1 AS node,
                    unnest(nodes, max_depth := 2)
                FROM trees
            )
        ), inputs AS MATERIALIZED (
            SELECT row_no, list(
                CASE WHEN level IS NULL
                    THEN (if(isfinite(numbers[feature]), numbers[feature], fill) - mean) / scale
                    ELSE (coalesce(texts[feature], 'missing') = level)::DOUBLE END
                ORDER BY slot
            ) AS vector
            FROM numbered JOIN slots USING (run_id) GROUP BY row_no
        ), walk AS (
            SELECT row_no, node_id FROM numbered
                LEFT JOIN (SELECT * FROM nodes WHERE node = 0) USING (run_id)
            UNION ALL
            SELECT row_no, node_id - node + if(vector[slot + 1] <= threshold, low, high)
            FROM walk LEFT JOIN inputs USING (row_no) JOIN nodes USING (node_id)
            WHERE shares IS NULL
        ), votes AS (
            SELECT row_no, [
                sum(shares[1] ORDER BY tree) / count(*), sum(shares[2] ORDER BY tree) / count(*),
                sum(shares[3] ORDER BY tree) / count(*)
            ][:max(len(shares))] AS probability
            FROM walk JOIN nodes USING (node_id) WHERE shares IS NOT NULL GROUP BY row_no
        )
        SELECT * EXCLUDE (row_no, numbers, texts),
            (list_position(probability, list_max(probability)) - 1)::INT AS prediction
        FROM numbered LEFT JOIN votes USING (row_no)
    )"""


def score_txns(rows: str, alias: str = "production") -> str:
    """Build a subquery that adds the aliased fraud model's `version` and predictions to `rows`."""
    return score_rows(
        f"(SELECT * FROM {rows}, {resolve_alias('fraud_classifier', alias)})",
        TXN_FEATURES,
    )


def score_flowers(rows: str, alias: str = "production") -> str:
    """Build a subquery that adds the aliased iris model's `version` and predictions to `rows`."""
    return score_rows(
        f"(SELECT * FROM {rows}, {resolve_alias('iris_classifier', alias)})",
        FLOWER_FEATURES,
    )
