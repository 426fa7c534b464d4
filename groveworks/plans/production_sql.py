"""DuckDB reference queries for the plans in `production`."""

from groveworks.plans.inputs_sql import (
    DISTINCT_INCOMING,
    FLOWER_FEATURES,
    FLOWER_NAMES,
    LABELLED_TXNS,
    TXN_FEATURES,
    VALID_SAMPLES,
    VALID_REQUESTS,
    resolve_alias,
    score_rows,
    score_flowers,
    score_txns,
)

SERVE_REQUESTS_BATCH = f"""
    SELECT request_id, prediction IS NOT NULL AS accepted,
        (SELECT version FROM {resolve_alias("iris_classifier")}) AS version, prediction,
        {FLOWER_NAMES}[prediction + 1] AS class_name, probability
    FROM iris_requests LEFT JOIN {score_flowers(VALID_REQUESTS)} USING (request_id)
"""

SCORE_INCOMING_TXNS = f"""
    SELECT txn_id, version, probability[2] AS fraud_probability, prediction,
        if(prediction = 1, 'fraud', 'normal') AS label_text
    FROM {score_txns(DISTINCT_INCOMING)}
"""

_REQUESTS_WITH_LIVE_RUN = f"""(
    WITH moves AS (
        SELECT model_name, set_at, arg_max(version, seq) AS version FROM model_aliases
        WHERE model_name = 'iris_classifier' AND alias = 'production' GROUP BY model_name, set_at
    ), loadable AS (
        SELECT model_name, version, run_id FROM model_versions JOIN saved_models USING (run_id)
        WHERE dataset = 'iris'
    )
    SELECT * FROM {VALID_REQUESTS}
        JOIN (SELECT DISTINCT request_id, received_at FROM iris_requests) USING (request_id)
        ASOF LEFT JOIN moves ON received_at >= set_at
        LEFT JOIN loadable USING (model_name, version)
)"""

REPLAY_REQUESTS_BY_LIVE_VERSION = f"""
    SELECT request_id, version, prediction, probability
    FROM {score_rows(_REQUESTS_WITH_LIVE_RUN, FLOWER_FEATURES)}
"""

PRODUCTION_FRAUD_REPORT = f"""
    WITH verdicts AS (
        SELECT is_fraud, prediction,
            (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
        FROM {score_txns(LABELLED_TXNS)} WINDOW ascending AS (ORDER BY probability[2])
    ), counts AS (
        SELECT label, count(*) FILTER (is_fraud = label) AS support,
            count(*) FILTER (prediction = label) AS predicted_rows,
            count(*) FILTER (is_fraud = label AND prediction = label) AS hits,
            avg((is_fraud = prediction)::INT) AS accuracy,
            (avg(mid_rank) FILTER (is_fraud = 1) - (sum(is_fraud) + 1) / 2)
                / nullif(sum(1 - is_fraud), 0) AS roc_auc
        FROM (VALUES (0), (1)) AS classes (label) LEFT JOIN verdicts ON true GROUP BY label
    )
    SELECT label, support, predicted_rows, hits / greatest(predicted_rows, 1) AS precision,
        hits / greatest(support, 1) AS recall,
        2 * hits / greatest(support + predicted_rows, 1) AS f1, accuracy, roc_auc
    FROM counts
"""

PRODUCTION_IRIS_REPORT = f"""
    WITH counts AS (
        SELECT label, count(*) FILTER (target = label) AS support,
            count(*) FILTER (prediction = label) AS predicted,
            count(*) FILTER (target = label AND prediction = label) AS hits,
            avg((target = prediction)::INT) AS accuracy
        FROM {score_flowers(VALID_SAMPLES)}, unnest([0, 1, 2]) AS classes (label)
        GROUP BY label HAVING support + predicted > 0
    )
    SELECT line, weighted_avg(hits / greatest(predicted, 1), weight) AS precision,
        weighted_avg(hits / greatest(support, 1), weight) AS recall,
        weighted_avg(2 * hits / (support + predicted), weight) AS f1,
        sum(support)::BIGINT AS support, accuracy
    FROM (
        SELECT *, unnest([{FLOWER_NAMES}[label + 1], 'macro avg', 'weighted avg']) AS line,
            unnest([1, 1, support]) AS weight
        FROM counts
    )
    GROUP BY line, accuracy
"""

MERCHANT_ERROR_COUNTS = f"""
    SELECT merchant_id, count(*) FILTER (is_fraud = 1 AND prediction = 1) AS caught,
        count(*) FILTER (is_fraud = 1 AND prediction = 0) AS missed,
        count(*) FILTER (is_fraud = 0 AND prediction = 1) AS false_alarms,
        count(*) FILTER (is_fraud = 0 AND prediction = 0) AS cleared,
        avg((is_fraud = prediction)::INT) AS accuracy
    FROM {score_txns(LABELLED_TXNS)} GROUP BY merchant_id
"""

RISKIEST_TXNS_PER_DAY = f"""
    SELECT make_timestamp(epoch_us(txn_time))::DATE AS txn_date,
        row_number() OVER (PARTITION BY txn_date ORDER BY probability[2] DESC, txn_id)::INT
            AS rank_no,
        txn_id, probability[2] AS fraud_probability
    FROM {score_txns(DISTINCT_INCOMING)} WHERE txn_time IS NOT NULL
    QUALIFY rank_no <= 100
"""

PRODUCTION_VS_STAGING = f"""
    SELECT live.prediction AS production_prediction, next.prediction AS staging_prediction,
        count(*) AS txn_count, avg(abs(live.probability[2] - next.probability[2])) AS mean_gap
    FROM {score_txns(DISTINCT_INCOMING)} AS live
        JOIN {score_txns(DISTINCT_INCOMING, "staging")} AS next USING (txn_id)
    GROUP BY live.prediction, next.prediction
"""

_MODELS = "(SELECT run_id, dataset FROM saved_models)"
_TXNS_BY_MODEL = f"(SELECT * FROM {LABELLED_TXNS} JOIN {_MODELS} ON dataset = 'fraud')"
_SAMPLES_BY_MODEL = (
    f"(SELECT * FROM {VALID_SAMPLES} JOIN {_MODELS} ON dataset = 'iris')"
)

SAVED_MODELS_RESCORE = f"""
    WITH verdicts AS (
        SELECT run_id, prediction = is_fraud AS hit FROM {score_rows(_TXNS_BY_MODEL, TXN_FEATURES)}
        UNION ALL
        SELECT run_id, prediction = target FROM {score_rows(_SAMPLES_BY_MODEL, FLOWER_FEATURES)}
    )
    SELECT run_id, dataset, count(hit) AS row_count, count(*) FILTER (hit) AS correct_rows,
        avg(hit::INT) AS accuracy,
        row_number() OVER (PARTITION BY dataset ORDER BY correct_rows DESC, run_id)::INT AS rank_no
    FROM {_MODELS} LEFT JOIN verdicts USING (run_id) GROUP BY run_id, dataset
"""
