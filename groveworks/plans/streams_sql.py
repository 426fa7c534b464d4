"""DuckDB reference queries for the plans in `streams`, after all input has been processed."""

from groveworks.plans.inputs_sql import (
    CURRENT_ALIASES,
    DISTINCT_INCOMING,
    TEST_PREDICTIONS,
    LABELLED_TXNS,
    MEASUREMENTS,
    RANKED_RUNS,
    VALID_SAMPLES,
    VALID_REQUESTS,
    score_flowers,
    score_txns,
)
from groveworks.plans.loading_sql import FRAUD_CSV_LOAD
from groveworks.plans.production_sql import SCORE_INCOMING_TXNS, SERVE_REQUESTS_BATCH

SERVE_REQUESTS_STREAM = SERVE_REQUESTS_BATCH

SCORE_INCOMING_STREAM = SCORE_INCOMING_TXNS

REQUEST_OUTCOMES_DAILY_STREAM = f"""
    SELECT make_timestamp(epoch_us(received_at))::DATE AS request_date,
        coalesce(class_name, 'rejected') AS outcome, count(*) AS call_count
    FROM ({SERVE_REQUESTS_BATCH})
        JOIN (SELECT DISTINCT request_id, received_at FROM iris_requests) USING (request_id)
    GROUP BY request_date, outcome
"""

FRAUD_FLAGS_HOURLY_STREAM = f"""
    SELECT date_trunc('hour', make_timestamp(epoch_us(txn_time))) AT TIME ZONE 'UTC' AS hour_start,
        count(*) AS txn_count, count(*) FILTER (prediction = 1) AS flagged_count,
        avg(prediction) AS flagged_share, avg(probability[2]) AS mean_probability
    FROM {score_txns(DISTINCT_INCOMING)} WHERE txn_time IS NOT NULL GROUP BY hour_start
"""

FRAUD_CSV_INGEST_STREAM = f"""
    SELECT file_name, count(*) FILTER (status = 'ok') AS accepted_rows,
        count(*) FILTER (status <> 'ok') AS rejected_rows,
        count(*) FILTER (is_fraud = 1) AS fraud_rows
    FROM (SELECT DISTINCT file_name FROM csv_lines WHERE starts_with(file_name, 'fraud/'))
        LEFT JOIN ({FRAUD_CSV_LOAD}) USING (file_name)
    GROUP BY file_name
"""

SPLIT_STABLE_STREAM = f"""
    SELECT txn_id, is_fraud,
        if(('0x' || left(md5('42|' || txn_id), 8))::BIGINT % 10 < 2, 'test', 'train') AS split
    FROM {LABELLED_TXNS}
"""

ALIAS_UPSERT_STREAM = f"SELECT * FROM {CURRENT_ALIASES}"

TOP_TWO_RUNS_STREAM = f"""
    SELECT experiment, rank_no, run_id, accuracy,
        count(*) OVER (PARTITION BY experiment) AS valid_runs
    FROM {RANKED_RUNS} QUALIFY rank_no <= 2
"""

RUNNING_ACCURACY_STREAM = f"""
    SELECT run_id, count(*) AS test_rows, count(*) FILTER (label = prediction) AS correct_rows,
        correct_rows / test_rows AS accuracy, max(logged_at) AS last_logged_at
    FROM {TEST_PREDICTIONS} GROUP BY run_id
"""

SCALER_STATISTICS_STREAM = f"""
    SELECT feature, count(*) AS row_count, avg(value) AS mean,
        if(min(value) = max(value), 0, stddev_pop(value)) AS std, if(std = 0, 1, std) AS scale
    FROM {VALID_SAMPLES} UNPIVOT (value FOR feature IN ({MEASUREMENTS}))
    GROUP BY feature
"""

SERVE_STREAM_ACROSS_PROMOTION = f"""
    SELECT request_id, version, prediction, probability
    FROM iris_requests JOIN (
        SELECT *, true AS is_early FROM {score_flowers(VALID_REQUESTS)}
        UNION ALL
        SELECT *, false FROM {score_flowers(VALID_REQUESTS, "staging")}
    ) USING (request_id)
    WHERE is_early = (received_at < TIMESTAMPTZ '2025-04-01 00:00:00+00')
"""
