"""DuckDB reference queries for the plans in `metrics`."""

from groveworks.plans.inputs_sql import TEST_PREDICTIONS

_BINARY_SCORES = """(
    SELECT DISTINCT run_id, row_id, label, probability[2] AS score FROM run_predictions
    WHERE split = 'test' AND label IN (0, 1) AND len(probability) = 2 AND isfinite(probability[2])
)"""

ACCURACY_BY_SPLIT = """
    SELECT run_id, count(*) FILTER (split = 'test') AS test_rows,
        count(*) FILTER (split = 'train') AS train_rows,
        avg(hit) FILTER (split = 'test') AS accuracy,
        avg(hit) FILTER (split = 'train') AS train_acc, train_acc - accuracy AS overfit_gap
    FROM (
        SELECT DISTINCT run_id, row_id, split, (label = prediction)::INT AS hit FROM run_predictions
    )
    WHERE split IN ('train', 'test') AND hit IS NOT NULL
    GROUP BY run_id
"""

CONFUSION_COUNTS = f"""
    SELECT run_id, label, prediction, count(*) AS row_count,
        row_count / sum(row_count) OVER (PARTITION BY run_id, label) AS label_share
    FROM {TEST_PREDICTIONS} GROUP BY run_id, label, prediction
"""

CLASS_REPORT = f"""
    WITH classes AS (
        SELECT DISTINCT run_id, unnest([label, prediction]) AS class_id FROM {TEST_PREDICTIONS}
    ), counts AS (
        SELECT run_id, class_id, count(*) FILTER (label = class_id) AS support,
            count(*) FILTER (prediction = class_id) AS predicted,
            count(*) FILTER (label = class_id AND prediction = class_id) AS hits
        FROM classes JOIN {TEST_PREDICTIONS} USING (run_id) GROUP BY run_id, class_id
    )
    SELECT run_id, class_id, hits / greatest(predicted, 1) AS precision,
        hits / greatest(support, 1) AS recall, 2 * hits / (predicted + support) AS f1, support
    FROM counts
"""

REPORT_AVERAGES = f"""
    SELECT run_id, average, weighted_avg(precision, weight) AS precision,
        weighted_avg(recall, weight) AS recall, weighted_avg(f1, weight) AS f1,
        sum(support)::BIGINT AS support, sum(recall * support) / sum(support) AS accuracy
    FROM (
        SELECT *, unnest(['macro', 'weighted']) AS average, unnest([1, support]) AS weight
        FROM ({CLASS_REPORT})
    )
    GROUP BY run_id, average
"""

ROC_AUC = f"""
    SELECT run_id, count(*) FILTER (label = 1) AS positives,
        count(*) FILTER (label = 0) AS negatives,
        (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
            AS roc_auc
    FROM (
        SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
        FROM {_BINARY_SCORES} WINDOW ascending AS (PARTITION BY run_id ORDER BY score)
    )
    GROUP BY run_id
"""

ROC_CURVE = f"""
    SELECT DISTINCT run_id, score AS threshold,
        (sum(label) OVER descending)::BIGINT AS true_positives,
        (sum(1 - label) OVER descending)::BIGINT AS false_positives,
        true_positives / nullif(sum(label) OVER run, 0) AS true_positive_rate,
        false_positives / nullif(sum(1 - label) OVER run, 0) AS false_positive_rate
    FROM {_BINARY_SCORES}
    WINDOW run AS (PARTITION BY run_id), descending AS (PARTITION BY run_id ORDER BY score DESC)
"""

PREDICTION_PREVIEW = """
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY row_id)::INT AS place, row_id,
        prediction, label, prediction = label AS is_correct
    FROM (
        SELECT DISTINCT run_id, row_id, prediction, label FROM run_predictions WHERE split = 'test'
    )
    QUALIFY place <= 5
"""

RANK_RUNS_FROM_PREDICTIONS = f"""
    WITH measured AS (
        SELECT run_id, count(*) AS test_rows,
            count(*) FILTER (label = prediction) / count(*) AS share
        FROM {TEST_PREDICTIONS} GROUP BY run_id
    )
    SELECT run_id, experiment,
        row_number() OVER (PARTITION BY experiment ORDER BY share DESC, seq)::INT AS rank_no,
        test_rows, share AS accuracy,
        CASE WHEN isfinite(runs.accuracy) THEN runs.accuracy END AS recorded_accuracy
    FROM measured JOIN runs USING (run_id)
"""

BEST_VS_RUNNER_UP = f"""
    WITH verdicts AS (
        SELECT run_id, row_id, label = prediction AS hit FROM {TEST_PREDICTIONS}
    ), pairs AS (
        SELECT experiment, list(run_id ORDER BY accuracy DESC, seq)[1] AS best_run_id,
            list(run_id ORDER BY accuracy DESC, seq)[2] AS second_run_id
        FROM runs SEMI JOIN verdicts USING (run_id) WHERE isfinite(accuracy)
        GROUP BY experiment HAVING count(*) > 1
    )
    SELECT experiment, best_run_id, second_run_id, count(other.hit) AS shared_rows,
        count(*) FILTER (best.hit AND other.hit) AS both_right,
        count(*) FILTER (best.hit AND NOT other.hit) AS only_best_right,
        count(*) FILTER (NOT best.hit AND other.hit) AS only_second_right,
        count(*) FILTER (NOT best.hit AND NOT other.hit) AS both_wrong
    FROM pairs JOIN verdicts AS best ON best.run_id = best_run_id
        LEFT JOIN verdicts AS other ON other.run_id = second_run_id AND other.row_id = best.row_id
    GROUP BY experiment, best_run_id, second_run_id
"""
