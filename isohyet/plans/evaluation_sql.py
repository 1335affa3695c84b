"""DuckDB SQL reference implementations of the queries in ``evaluation``."""

from isohyet.plans.inputs_sql import SCORES, class_name, rank

_CASES = f"(SELECT * FROM {SCORES} WHERE label >= 0)"

CLASSES_PRESENT = f"""
SELECT DISTINCT model_name, class_index, {class_name("class_index")} AS class_name
FROM (SELECT model_name, unnest([label, prediction]) AS class_index FROM {_CASES})"""

CONFUSION_MATRIX = f"""
SELECT a.model_name, a.class_index AS label, b.class_index AS prediction,
  a.class_name AS label_name, b.class_name AS prediction_name, count(score_id) AS row_count
FROM ({CLASSES_PRESENT}) a JOIN ({CLASSES_PRESENT}) b ON a.model_name = b.model_name
LEFT JOIN {_CASES} c
  ON c.model_name = a.model_name AND c.label = a.class_index AND c.prediction = b.class_index
GROUP BY ALL"""

_PER_CLASS = f"""(
  SELECT model_name, class_name, "precision", recall,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1, support
  FROM (
    SELECT model_name, class_name,
      coalesce(avg((label = prediction)::INT) FILTER (prediction = class_index), 0) AS "precision",
      coalesce(avg((label = prediction)::INT) FILTER (label = class_index), 0) AS recall,
      count(*) FILTER (label = class_index) AS support
    FROM ({CLASSES_PRESENT}) JOIN {_CASES} USING (model_name) GROUP BY ALL))"""

CLASSIFICATION_METRICS = f"""
SELECT model_name, scored_rows, accuracy, "precision", recall, f1
FROM (SELECT model_name, count(*) AS scored_rows, avg((label = prediction)::INT) AS accuracy
      FROM {_CASES} GROUP BY ALL)
JOIN (SELECT model_name, sum(COLUMNS(['precision', 'recall', 'f1']) * support) / sum(support)
      FROM {_PER_CLASS} GROUP BY ALL) USING (model_name)"""

CLASSIFICATION_REPORT = f"""
FROM {_PER_CLASS}
UNION ALL
SELECT model_name, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM {_PER_CLASS} GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', "precision", recall, f1, scored_rows
FROM ({CLASSIFICATION_METRICS})"""

_CLASS_SCORES = f"""(
  SELECT model_name, class_index, label = class_index AS positive,
    probability[class_index + 1] AS score
  FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS class_index FROM {_CASES}))"""

ROC_CURVES = f"""
WITH steps AS (
  SELECT model_name, class_index, score, count(*) FILTER (positive) AS p, count(*) - p AS n
  FROM {_CLASS_SCORES} GROUP BY model_name, class_index, score),
points AS (
  SELECT model_name, class_index, row_number() OVER falling AS point, score AS threshold,
    sum(n) OVER falling / sum(n) OVER whole AS fpr, sum(p) OVER falling / sum(p) OVER whole AS tpr
  FROM steps
  WINDOW whole AS (PARTITION BY model_name, class_index),
    falling AS (PARTITION BY model_name, class_index ORDER BY score DESC)
  QUALIFY sum(n) OVER whole > 0 AND sum(p) OVER whole > 0)
FROM points UNION ALL SELECT DISTINCT model_name, class_index, 0, NULL, 0, 0 FROM points"""

ROC_AUC = f"""
WITH ranks AS (
  SELECT *, rank() OVER (PARTITION BY model_name, class_index ORDER BY score)
    + (count(*) OVER (PARTITION BY model_name, class_index, score) - 1) / 2 AS mean_rank
  FROM {_CLASS_SCORES}),
areas AS (
  SELECT model_name, {class_name("class_index")} AS class_name,
    count(*) FILTER (positive) AS support,
    (sum(mean_rank) FILTER (positive) - support * (support + 1) / 2)
      / nullif(support * (count(*) - support), 0) AS auc
  FROM ranks GROUP BY model_name, class_index)
FROM areas
UNION ALL
SELECT model_name, 'weighted avg', coalesce(sum(support) FILTER (auc IS NOT NULL), 0)::BIGINT,
  sum(auc * support) / sum(support) FILTER (auc IS NOT NULL)
FROM areas GROUP BY model_name"""

EVALUATION_REPORT = f"""
SELECT metrics.*, auc FROM ({CLASSIFICATION_METRICS}) metrics JOIN ({ROC_AUC}) USING (model_name)
WHERE class_name = 'weighted avg'"""

COMPARE_MODELS = (
    f"SELECT {rank('f1', 'model_name')} AS rank, * FROM ({EVALUATION_REPORT})"
)
