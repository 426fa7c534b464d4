"""DuckDB SQL equivalents of the plans in `tracking`."""

from groveworks.plans.inputs_sql import (
    CURRENT_ALIASES,
    RANKED_RUNS,
    VALID_SAMPLES,
    resolve_alias,
    score_flowers,
)

RUN_LEADERBOARD = f"""
    SELECT experiment, rank_no, run_id, run_name, accuracy,
        'runs:/' || run_id || '/model' AS model_uri
    FROM {RANKED_RUNS} SEMI JOIN experiments USING (experiment)
"""

EXPERIMENT_TOP_TWO = f"""
    SELECT experiment, count(run_id) AS run_count, count(rank_no) AS valid_runs,
        any_value(run_id) FILTER (rank_no = 1) AS best_run_id,
        any_value(accuracy) FILTER (rank_no = 1) AS best_accuracy,
        any_value(run_id) FILTER (rank_no = 2) AS second_run_id,
        any_value(accuracy) FILTER (rank_no = 2) AS second_accuracy
    FROM experiments LEFT JOIN runs USING (experiment)
        LEFT JOIN (SELECT run_id, rank_no FROM {RANKED_RUNS}) USING (run_id)
    GROUP BY experiment
"""

SETTING_COMPARISON = f"""
    SELECT 'n' || n_estimators || '_d' || coalesce(max_depth::VARCHAR, 'None') AS setting_name,
        count(*) AS run_count, avg(accuracy) AS mean_accuracy,
        avg(train_acc) FILTER (isfinite(train_acc)) AS mean_train_acc,
        count(*) FILTER (rank_no = 1) AS wins
    FROM {RANKED_RUNS} WHERE n_estimators IS NOT NULL GROUP BY n_estimators, max_depth
"""

RUN_LOG_RECORDS = """
    WITH calls AS (
        SELECT *, seq = max(seq) OVER (PARTITION BY run_id, field) AS is_latest,
            if(regexp_full_match(param_value, '[0-9]{1,9}'), param_value::INT, NULL) AS whole,
            CASE WHEN isfinite(metric_value) THEN metric_value END AS metric
        FROM run_logs
    )
    SELECT run_id, arg_max(experiment, seq) AS experiment,
        max(whole) FILTER (is_latest AND field = 'n_estimators') AS n_estimators,
        max(whole) FILTER (is_latest AND field = 'max_depth') AS max_depth,
        max(metric) FILTER (is_latest AND field = 'accuracy') AS accuracy,
        max(metric) FILTER (is_latest AND field = 'train_acc') AS train_acc,
        max(logged_at) AS last_logged_at
    FROM calls GROUP BY run_id
"""

RUN_ACCURACY_MERGE = """
    WITH logged AS (
        SELECT run_id, arg_max(experiment, seq) AS experiment,
            arg_max(metric_value, seq) FILTER (field = 'accuracy' AND isfinite(metric_value))
                AS accuracy
        FROM run_logs GROUP BY run_id
    )
    SELECT run_id, coalesce(runs.experiment, logged.experiment) AS experiment,
        coalesce(logged.accuracy, if(isfinite(runs.accuracy), runs.accuracy, NULL)) AS accuracy,
        CASE WHEN runs.seq IS NULL THEN 'inserted'
            WHEN logged.accuracy IS NULL THEN 'kept' ELSE 'updated' END AS action
    FROM runs FULL JOIN logged USING (run_id)
"""

_PROMOTION_CANDIDATES = f"""(
    SELECT model_name, best_run_id, second_run_id, previous_version,
        coalesce(highest, 0) + 1 AS next_version
    FROM experiments JOIN ({EXPERIMENT_TOP_TWO}) USING (experiment)
    LEFT JOIN (
        SELECT model_name, version AS previous_version FROM {CURRENT_ALIASES}
        WHERE alias = 'production'
    ) USING (model_name)
    LEFT JOIN (
        SELECT model_name, max(version) AS highest FROM model_versions GROUP BY model_name
    ) USING (model_name)
)"""

REGISTER_BEST_RUNS = f"""
    SELECT model_name, best_run_id AS run_id, next_version AS version,
        'runs:/' || best_run_id || '/model' AS model_uri, previous_version
    FROM {_PROMOTION_CANDIDATES} WHERE best_run_id IS NOT NULL
"""

PROMOTE_RUNNERS_UP = f"""
    SELECT model_name, if(second_run_id IS NULL, 'skipped', 'promoted') AS status,
        second_run_id AS run_id, previous_version,
        if(second_run_id IS NULL, previous_version, next_version) AS production_version
    FROM {_PROMOTION_CANDIDATES}
"""

ROLL_BACK_TO_BEST = f"""
    SELECT model_name, best_run_id,
        CASE WHEN lowest IS NULL THEN 'not_registered'
            WHEN lowest = previous_version THEN 'unchanged' ELSE 'moved' END AS status,
        previous_version, coalesce(lowest, previous_version) AS production_version
    FROM {_PROMOTION_CANDIDATES} LEFT JOIN (
        SELECT model_name, run_id AS best_run_id, min(version) AS lowest
        FROM model_versions GROUP BY model_name, run_id
    ) USING (model_name, best_run_id)
    WHERE best_run_id IS NOT NULL
"""

PROMOTE_RUNNER_UP_AND_ROLL_BACK = f"""
    WITH leaders AS (
        SELECT * FROM ({EXPERIMENT_TOP_TWO})
        WHERE experiment = 'iris_classification' AND valid_runs > 1
    ), versions AS (SELECT * FROM model_versions WHERE model_name = 'iris_classifier')
    SELECT 1 AS step_no, 'before' AS state, version, run_id,
        (SELECT avg((prediction = target)::INT) FROM {score_flowers(VALID_SAMPLES)}) AS accuracy
    FROM {resolve_alias("iris_classifier")}
    UNION ALL
    SELECT 2, 'promoted', (SELECT max(version) + 1 FROM versions), second_run_id, second_accuracy
    FROM leaders
    UNION ALL
    SELECT 3, 'rolled_back', min(version), run_id, best_accuracy
    FROM leaders JOIN versions ON run_id = best_run_id GROUP BY run_id, best_accuracy
"""

MODEL_VERSION_LISTING = f"""
    SELECT model_name, version, run_id, run_name,
        if(isfinite(accuracy), accuracy, NULL) AS accuracy,
        version = max(version) OVER (PARTITION BY model_name) AS is_latest,
        coalesce(pointers, []) AS aliases
    FROM model_versions LEFT JOIN runs USING (run_id)
    LEFT JOIN (
        SELECT model_name, version, list(alias ORDER BY alias) AS pointers
        FROM {CURRENT_ALIASES} GROUP BY model_name, version
    ) USING (model_name, version)
"""

ALIAS_RESOLUTION = f"""
    SELECT model_name, alias, version, run_id, model_uri,
        CASE WHEN model_uri IS NULL THEN 'no_version'
            WHEN run_id IN (SELECT run_id FROM saved_models) THEN 'ok' ELSE 'no_model' END AS status
    FROM {CURRENT_ALIASES} LEFT JOIN model_versions USING (model_name, version)
"""

ALIAS_HISTORY = """
    SELECT seq, model_name, alias, version, set_at, lag(version) OVER moves AS previous_version,
        lead(set_at) OVER moves AS replaced_at,
        CASE WHEN previous_version IS NULL THEN 'first'
            WHEN previous_version = version THEN 'same'
            WHEN seq > min(seq) OVER (PARTITION BY model_name, alias, version) THEN 'rollback'
            ELSE 'new' END AS kind
    FROM (SELECT DISTINCT * FROM model_aliases)
    WINDOW moves AS (PARTITION BY model_name, alias ORDER BY seq)
"""
