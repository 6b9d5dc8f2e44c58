"""What the monitoring queries return, stated in DuckDB's SQL. The tests compare the two."""

SCREENING_CTE = """
WITH entries AS (
    SELECT DISTINCT *, (score > 0.5)::INT AS predicted
    FROM screening_scores WHERE actual IN (0, 1) AND isfinite(score))"""

CONFUSION_COUNTS = """count(*) FILTER (actual = 1 AND predicted = 1) AS tp,
    count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
    count(*) FILTER (actual = 1 AND predicted = 0) AS fn,
    count(*) FILTER (actual = 0 AND predicted = 0) AS tn"""

_GRADING_CTE = """
WITH entries AS (
    SELECT DISTINCT *, (list_position(proba, list_max(proba)) + 2)::INT AS predicted
    FROM grading_scores
    WHERE actual BETWEEN 3 AND 8 AND len(proba) = 6
        AND len([p FOR p IN proba IF isfinite(p)]) = 6),
classes AS (SELECT DISTINCT model_id, unnest([actual, predicted]) AS grade FROM entries)"""

# The Mann-Whitney statistic, from the mean ranks of tied scores.
_MEAN_RANK = "(rank() OVER w + count(*) OVER w) / 2"
_AUC = """(sum(mean_rank) FILTER (positive) / nullif(count_if(positive), 0)
    - (count_if(positive) + 1) / 2) / nullif(count_if(NOT positive), 0)"""

BINARY_METRICS = f"""{SCREENING_CTE}
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS label_auc
FROM (SELECT model_id, {CONFUSION_COUNTS} FROM entries GROUP BY ALL)
"""

ROC_AUC = f"""{SCREENING_CTE},
ranked AS (
    SELECT model_id, actual = 1 AS positive, {_MEAN_RANK} AS mean_rank
    FROM entries WINDOW w AS (PARTITION BY model_id ORDER BY score))
SELECT model_id, count(*) FILTER (positive) AS n_positive,
    count(*) FILTER (NOT positive) AS n_negative, {_AUC} AS roc_auc
FROM ranked GROUP BY ALL
"""

CONFUSION_MATRIX = f"""{_GRADING_CTE},
cells AS (
    SELECT model_id, a.grade AS actual, b.grade AS predicted
    FROM classes a JOIN classes b USING (model_id))
SELECT model_id, actual, predicted, count(score_id) AS n
FROM cells LEFT JOIN entries USING (model_id, actual, predicted) GROUP BY ALL
"""

CLASS_REPORT = f"""{_GRADING_CTE},
counts AS (
    SELECT model_id, grade, count(*) FILTER (actual = grade) AS support,
        count(*) FILTER (predicted = grade) AS claimed,
        count(*) FILTER (actual = grade AND predicted = grade) AS correct
    FROM classes JOIN entries USING (model_id) GROUP BY ALL),
grades AS (
    SELECT *, coalesce(correct / nullif(claimed, 0), 0) AS p,
        coalesce(correct / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM counts)
SELECT model_id, grade::TEXT AS item, p AS precision, r AS recall, f AS f1, support FROM grades
UNION ALL
SELECT model_id, 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM grades GROUP BY ALL
UNION ALL
SELECT model_id, 'weighted', sum(p * support) / sum(support), sum(r * support) / sum(support),
    sum(f * support) / sum(support), sum(support)::BIGINT
FROM grades GROUP BY ALL
UNION ALL
SELECT model_id, 'accuracy', hits, hits, hits, n
FROM (
    SELECT model_id, avg((actual = predicted)::INT) AS hits, count(*) AS n
    FROM entries GROUP BY ALL)
"""

ONE_VERSUS_REST_AUC = f"""{_GRADING_CTE},
scores AS (
    SELECT model_id, actual, unnest(range(3, 9)) AS grade, unnest(proba) AS score FROM entries),
ranked AS (
    SELECT model_id, grade, actual = grade AS positive, {_MEAN_RANK} AS mean_rank
    FROM scores WINDOW w AS (PARTITION BY model_id, grade ORDER BY score)),
grades AS (
    SELECT model_id, grade::TEXT AS item, count(*) FILTER (positive) AS support, {_AUC} AS roc_auc
    FROM ranked GROUP BY ALL)
SELECT * FROM grades
UNION ALL
SELECT model_id, 'macro', sum(support)::BIGINT, avg(roc_auc) FROM grades GROUP BY ALL
UNION ALL
SELECT model_id, 'weighted', sum(support)::BIGINT,
    sum(roc_auc * support) / sum(support) FILTER (roc_auc IS NOT NULL)
FROM grades GROUP BY ALL
"""

LOG_LOSS = f"""{_GRADING_CTE}
SELECT model_id, count(*) AS n, count(*) FILTER (proba[actual - 2] < 1e-16) AS n_clipped,
    avg(-ln(greatest(proba[actual - 2], 1e-16))) AS log_loss
FROM entries GROUP BY ALL
"""
