"""Independent DuckDB reference queries for run analysis, using views named after the source tables."""

_SCORES = """(
    SELECT *, list_position(s, top)::INT - 1 AS prediction,
           list_sum([exp(v - top) FOR v IN s]) AS total
    FROM (SELECT *, if(len(scores) > 0 AND len([v FOR v IN scores IF isfinite(v)]) = len(scores),
                       scores::DOUBLE[], NULL) AS s, list_max(s) AS top
          FROM (SELECT DISTINCT ON (score_id) * FROM sample_scores)))"""

VALID_SCORES = f"""(
    SELECT *, (prediction = label)::INT AS correct,
           if(is_logit, ln(total) + (top - s[label + 1]), -ln(greatest(s[label + 1], 1e-7))) AS loss
    FROM {_SCORES} WHERE label >= 0 AND label < len(s))"""

CLASS_PROBABILITIES = f"""
SELECT score_id, prediction, probabilities, probabilities[prediction + 1] AS confidence
FROM (SELECT *, if(is_logit, [exp(v - top) / total FOR v IN s], s) AS probabilities
      FROM {_SCORES})"""

EPOCH_METRICS = f"""
SELECT run_id, epoch, split, count(*) AS samples, count(DISTINCT batch_no) AS batches,
       avg(correct) AS accuracy, avg(loss) AS loss,
       sum(loss / batch_rows) / batches AS batch_mean_loss
FROM (SELECT *, count(*) OVER (PARTITION BY run_id, epoch, split, batch_no) AS batch_rows
      FROM {VALID_SCORES} WHERE noise_type = 'clean')
GROUP BY run_id, epoch, split"""

_CONDITION = "run_id, noise_type, noise_level"

CLASSIFICATION_REPORT = f"""
WITH tested AS (FROM {VALID_SCORES} WHERE split = 'test'),
truths AS (SELECT {_CONDITION}, label AS class, count(*) AS true_rows, sum(correct) AS hits
           FROM tested GROUP BY ALL),
guesses AS (SELECT {_CONDITION}, prediction AS class, count(*) AS guessed FROM tested GROUP BY ALL),
classes AS (SELECT {_CONDITION}, class,
                   coalesce(true_rows, 0) AS n, coalesce(hits, 0) AS right_rows,
                   coalesce(hits / guessed, 0) AS p, coalesce(hits / true_rows, 0) AS r,
                   if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
            FROM truths FULL JOIN guesses USING ({_CONDITION}, class))
SELECT {_CONDITION}, class::VARCHAR AS report_line, p AS precision_value, r AS recall_value,
       f AS f1, n AS support FROM classes
UNION ALL SELECT {_CONDITION}, 'macro', avg(p), avg(r), avg(f), sum(n)::BIGINT
          FROM classes GROUP BY ALL
UNION ALL SELECT {_CONDITION}, 'weighted', sum(p * n) / sum(n), sum(r * n) / sum(n),
                 sum(f * n) / sum(n), sum(n)::BIGINT FROM classes GROUP BY ALL
UNION ALL SELECT {_CONDITION}, 'accuracy', avg(correct), avg(correct), avg(correct), count(*)
          FROM tested GROUP BY ALL"""

_NOISE_PIVOT_COLUMNS = ", ".join(
    f"""coalesce(max(support) FILTER (noise_type = '{noise_type}'), 0) AS {noise_type}_samples,
        max(f1) FILTER (noise_type = '{noise_type}' AND report_line = 'accuracy') AS {noise_type}_accuracy,
        max(f1) FILTER (noise_type = '{noise_type}' AND report_line = 'weighted') AS {noise_type}_f1"""
    for noise_type in ("semantic", "syntactic")
)

LOGGED_NOISE_CURVES = f"""
SELECT run_id, noise_level, {_NOISE_PIVOT_COLUMNS}
FROM ({CLASSIFICATION_REPORT}) WHERE noise_type IN ('semantic', 'syntactic') GROUP BY ALL"""

NOISE_DROP_VERDICT = f"""
SELECT *,
       100 * (clean_accuracy - semantic_accuracy) / nullif(clean_accuracy, 0) AS semantic_drop_pct,
       100 * (clean_accuracy - syntactic_accuracy) / nullif(clean_accuracy, 0)
           AS syntactic_drop_pct,
       CASE WHEN semantic_drop_pct > syntactic_drop_pct THEN 'semantic'
            WHEN clean_accuracy > 0 THEN 'syntactic' END AS most_harmful
FROM (SELECT run_id, avg(correct) FILTER (noise_type = 'clean') AS clean_accuracy,
             avg(correct) FILTER (noise_type = 'semantic') AS semantic_accuracy,
             avg(correct) FILTER (noise_type = 'syntactic') AS syntactic_accuracy
      FROM {VALID_SCORES} WHERE split = 'test' AND (noise_type = 'clean' OR noise_level = 0.2)
      GROUP BY run_id)
WHERE clean_accuracy + semantic_accuracy + syntactic_accuracy IS NOT NULL"""

LATEST_ENTRIES = """(
    SELECT run_id, epoch, split, if(isnan(loss), NULL, loss) AS loss,
           if(isnan(accuracy), NULL, accuracy) / if(in_percent, 100, 1) AS accuracy
    FROM epoch_history
    QUALIFY row_number() OVER (
        PARTITION BY run_id, epoch, split ORDER BY logged_at DESC, entry_id DESC) = 1)"""

LEARNING_CURVES = f"""
SELECT run_id, epoch, model_family, framework,
       max(loss) FILTER (split = 'train') AS train_loss,
       max(accuracy) FILTER (split = 'train') AS train_accuracy,
       max(loss) FILTER (split = 'val') AS val_loss,
       max(accuracy) FILTER (split = 'val') AS val_accuracy
FROM {LATEST_ENTRIES} LEFT JOIN training_runs USING (run_id)
WHERE split IN ('train', 'val') GROUP BY ALL"""

CONVERGENCE_BY_FAMILY = f"""
SELECT model_family, framework, epoch, count(*) AS run_count,
       avg(train_accuracy) AS mean_train_accuracy, avg(val_accuracy) AS mean_val_accuracy,
       avg(train_accuracy - val_accuracy) AS overfit_gap, max(val_accuracy) AS best_val_accuracy
FROM ({LEARNING_CURVES})
WHERE model_family IS NOT NULL AND train_accuracy + val_accuracy IS NOT NULL GROUP BY ALL"""

_FINISHED_RUNS = f"""(
    FROM (SELECT run_id, arg_max(accuracy, epoch) AS final FROM {LATEST_ENTRIES}
          WHERE split = 'val' AND accuracy IS NOT NULL GROUP BY run_id)
    JOIN training_runs USING (run_id))"""

FINAL_COMPARISON = f"""
SELECT study_id, model_family,
       last(final ORDER BY started_at, run_id) FILTER (framework = 'fw_a') AS fw_a_accuracy,
       last(final ORDER BY started_at, run_id) FILTER (framework = 'fw_b') AS fw_b_accuracy
FROM {_FINISHED_RUNS} WHERE framework IN ('fw_a', 'fw_b') GROUP BY ALL"""

BEST_MODEL_GAIN = f"""
SELECT study_id, max(final) FILTER (model_family = 'dense') AS best_dense,
       max(final) FILTER (model_family = 'conv') AS best_conv, best_conv - best_dense AS gain
FROM {_FINISHED_RUNS} WHERE model_family IN ('dense', 'conv') GROUP BY study_id"""

FRAMEWORK_AVERAGE = f"""
SELECT study_id, framework, count(*) AS run_count, avg(final) AS mean_accuracy
FROM {_FINISHED_RUNS} WHERE model_family IN ('dense', 'conv') GROUP BY ALL"""

TRAINING_TIME_COMPARISON = """
WITH times AS (
    SELECT run_id, model_family, framework,
           max(epoch_us(logged_at) - epoch_us(started_at)) / 1e6 AS seconds, max(epoch) AS epochs
    FROM epoch_history JOIN training_runs USING (run_id)
    WHERE epoch >= 1 AND logged_at >= started_at GROUP BY ALL),
medians AS (
    SELECT model_family, framework, count(*) AS run_count, median(seconds) AS median_run_seconds,
           median(seconds / epochs) AS median_epoch_seconds
    FROM times GROUP BY ALL)
SELECT own.*, own.median_epoch_seconds / nullif(dense.median_epoch_seconds, 0) AS ratio_to_dense
FROM medians own
LEFT JOIN medians dense ON dense.framework = own.framework AND dense.model_family = 'dense'"""
