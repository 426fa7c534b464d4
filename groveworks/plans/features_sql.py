"""DuckDB reference queries for the plans in `features`."""

from __future__ import annotations

from groveworks.plans.inputs_sql import (
    DISTINCT_INCOMING,
    LABELLED_TXNS,
    TXN_FEATURES,
    VALID_SAMPLES,
)


def _numbers(txns: str) -> str:
    """Unpivot to one row per transaction and numeric `feature`; a non-finite `value` is null."""
    return f"""(
        SELECT txn_id, place, feature, CASE WHEN isfinite(raw) THEN raw END AS value FROM (
            SELECT txn_id, generate_subscripts(map_keys(numbers), 1) AS place,
                unnest(map_keys(numbers)) AS feature, unnest(map_values(numbers)) AS raw
            FROM (SELECT txn_id, {TXN_FEATURES} FROM {txns})
        )
    )"""


def _unpivot_categories(txns: str) -> str:
    """Unpivot to one row per transaction and categorical `feature`, with its `level`."""
    return f"""(
        SELECT txn_id, place, feature, coalesce(raw, 'missing') AS level FROM (
            SELECT txn_id, generate_subscripts(map_keys(texts), 1) AS place,
                unnest(map_keys(texts)) AS feature, unnest(map_values(texts)) AS raw
            FROM (SELECT txn_id, {TXN_FEATURES} FROM {txns})
        )
    )"""


def _numeric_stats(training: str) -> str:
    return f"""
        SELECT feature, count(*) - count(value) AS missing_rows, median, avg(filled) AS mean,
            if(min(filled) = max(filled), 0, stddev_pop(filled)) AS std,
            if(std = 0, 1, std) AS scale
        FROM (
            SELECT *, coalesce(value, median) AS filled FROM {_numbers(training)}
            JOIN (
                SELECT feature, median(value) AS median FROM {_numbers(training)} GROUP BY feature
            ) USING (feature)
        )
        GROUP BY feature, median
    """


def _levels(training: str) -> str:
    return f"""
        SELECT feature, level, count(*) AS row_count,
            (4 + row_number() OVER (ORDER BY place, level))::INT AS slot
        FROM {_unpivot_categories(training)} GROUP BY place, feature, level
    """


def _one_hot_indicators(training: str, txns: str) -> str:
    return f"""(
        SELECT txn_id, feature, slot, (own.level = known.level)::INT AS value
        FROM {_unpivot_categories(txns)} AS own JOIN ({_levels(training)}) AS known USING (feature)
    )"""


def _feature_vectors(training: str, txns: str) -> str:
    return f"""
        SELECT txn_id, list(value ORDER BY slot) AS features FROM (
            SELECT txn_id, place - 1 AS slot,
                coalesce((coalesce(value, median) - mean) / scale, 0) AS value
            FROM {_numbers(txns)} LEFT JOIN ({_numeric_stats(training)}) USING (feature)
            UNION ALL
            SELECT txn_id, slot, value FROM {_one_hot_indicators(training, txns)}
        )
        GROUP BY txn_id
    """


SPLIT_STRATIFIED = f"""
    WITH sizes AS (
        SELECT is_fraud, count(*) AS size, sum(size) OVER () AS total, total * 4 // 5 AS places
        FROM {LABELLED_TXNS} GROUP BY is_fraud
    ), quotas AS (
        SELECT is_fraud, places * size // total + (
            row_number() OVER (ORDER BY places * size % total DESC, is_fraud)
                <= places - sum(places * size // total) OVER ()
        )::INT AS quota
        FROM sizes
    )
    SELECT txn_id, is_fraud, if(
        row_number() OVER (PARTITION BY is_fraud ORDER BY md5('42|' || txn_id), txn_id) <= quota,
        'train', 'test'
    ) AS split
    FROM {LABELLED_TXNS} JOIN quotas USING (is_fraud)
"""

SPLIT_PLAIN = f"""
    SELECT sample_id, target, if(
        row_number() OVER (ORDER BY md5('42|' || sample_id), sample_id)
            <= count(*) OVER () * 4 // 5,
        'train', 'test'
    ) AS split
    FROM {VALID_SAMPLES}
"""

NUMERIC_FIT_STATISTICS = f"""
    SELECT * REPLACE (coalesce(missing_rows, 0) AS missing_rows)
    FROM unnest(['amount', 'hour', 'transaction_count_1h', 'distance_from_home_km', 'age'])
        AS features (feature)
    LEFT JOIN ({_numeric_stats(LABELLED_TXNS)}) USING (feature)
"""

CATEGORY_LEVELS = _levels(LABELLED_TXNS)

IMPUTE_INCOMING = f"""
    WITH filled AS (
        SELECT txn_id, list(coalesce(value, median) ORDER BY place) AS numbers,
            count(*) - count(value) AS gaps
        FROM {_numbers(DISTINCT_INCOMING)} LEFT JOIN ({NUMERIC_FIT_STATISTICS}) USING (feature)
        GROUP BY txn_id
    )
    SELECT txn_id, numbers[1] AS amount, numbers[2] AS hour, numbers[3] AS transaction_count_1h,
        numbers[4] AS distance_from_home_km, numbers[5] AS age,
        coalesce(merchant_category, 'missing') AS merchant_category,
        coalesce(card_type, 'missing') AS card_type, coalesce(country, 'missing') AS country,
        (gaps + 3 - list_count([merchant_category, card_type, country]))::INT AS filled_count
    FROM {DISTINCT_INCOMING} JOIN filled USING (txn_id)
"""

STANDARDIZE_IRIS = f"""
    SELECT sample_id,
        if(
            min(COLUMNS('_length|_width')) OVER () = max(COLUMNS('_length|_width')) OVER (), 0,
            (COLUMNS('_length|_width') - avg(COLUMNS('_length|_width')) OVER ())
                / stddev_pop(COLUMNS('_length|_width')) OVER ()
        ),
        target
    FROM {VALID_SAMPLES}
"""

STANDARDIZE_EMBEDDINGS = """
    WITH elements AS (
        SELECT vec_id, place, CASE WHEN isfinite(raw) THEN raw::DOUBLE END AS value FROM (
            SELECT vec_id, generate_subscripts(embedding, 1) AS place, unnest(embedding) AS raw
            FROM embeddings
        )
    ), fits AS (
        SELECT place, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS scale
        FROM elements GROUP BY place
    ), scaled AS (
        SELECT vec_id, list((value - mean) / scale ORDER BY place) AS features
        FROM elements JOIN fits USING (place) GROUP BY vec_id
    )
    SELECT vec_id, if(len(embedding) = 0, [], features) AS features
    FROM embeddings LEFT JOIN scaled USING (vec_id)
"""

ONE_HOT_INCOMING = f"""
    SELECT txn_id,
        list(value ORDER BY slot) FILTER (feature = 'merchant_category') AS merchant_category_hot,
        list(value ORDER BY slot) FILTER (feature = 'card_type') AS card_type_hot,
        list(value ORDER BY slot) FILTER (feature = 'country') AS country_hot
    FROM {_one_hot_indicators(LABELLED_TXNS, DISTINCT_INCOMING)} GROUP BY txn_id
"""

UNSEEN_CATEGORIES = f"""
    SELECT feature, level, count(*) AS txn_count,
        count(*) / (SELECT count(DISTINCT txn_id) FROM incoming_txns) AS txn_share
    FROM {_unpivot_categories(DISTINCT_INCOMING)}
        ANTI JOIN {_unpivot_categories(LABELLED_TXNS)} USING (feature, level)
    GROUP BY feature, level
"""

FRAUD_FEATURE_VECTORS = _feature_vectors(LABELLED_TXNS, DISTINCT_INCOMING)

CLASS_WEIGHTS = f"""
    SELECT dataset, label, count(*) AS row_count,
        avg(row_count) OVER (PARTITION BY dataset) / row_count AS weight
    FROM (
        SELECT 'fraud' AS dataset, is_fraud AS label FROM {LABELLED_TXNS}
        UNION ALL
        SELECT 'iris', target FROM {VALID_SAMPLES}
    )
    GROUP BY dataset, label
"""

FRAUD_TRAINING_SET = f"""
    WITH sides AS ({SPLIT_STRATIFIED}), training AS (
        SELECT card_txns.* FROM card_txns JOIN sides USING (txn_id) WHERE split = 'train'
    ), weights AS (
        SELECT 'train' AS split, is_fraud, avg(count(*)) OVER () / count(*) AS weight
        FROM training GROUP BY is_fraud
    )
    SELECT txn_id, is_fraud, split, features, weight
    FROM sides JOIN ({_feature_vectors("training", LABELLED_TXNS)}) USING (txn_id)
        LEFT JOIN weights USING (split, is_fraud)
"""
