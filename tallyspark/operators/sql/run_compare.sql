-- The three best production runs by ROC AUC, one row per item and run.
WITH chosen AS (
  SELECT * FROM experiment_runs
  WHERE list_contains(tags, 'production') AND metrics.auc_roc IS NOT NULL AND NOT isnan(metrics.auc_roc)
  ORDER BY metrics.auc_roc DESC, run_id LIMIT 3
), items AS (
  SELECT run_id, 'parameter' AS kind, 'algorithm' AS item, parameters.algorithm AS p, NULL::DOUBLE AS v FROM chosen
  UNION ALL SELECT run_id, 'parameter', 'learning_rate', parameters.learning_rate, NULL FROM chosen
  UNION ALL SELECT run_id, 'parameter', 'max_depth', parameters.max_depth, NULL FROM chosen
  UNION ALL SELECT run_id, 'metric', 'accuracy', NULL, metrics.accuracy FROM chosen
  UNION ALL SELECT run_id, 'metric', 'f1', NULL, metrics.f1 FROM chosen
  UNION ALL SELECT run_id, 'metric', 'auc_roc', NULL, metrics.auc_roc FROM chosen
  UNION ALL SELECT run_id, 'metric', 'rmse', NULL, metrics.rmse FROM chosen
), clean AS (SELECT * REPLACE (CASE WHEN isnan(v) THEN NULL ELSE v END AS v) FROM items)
SELECT kind, item, run_id, p AS parameter_value, v AS metric_value,
       CASE WHEN kind = 'metric' THEN run_id = (
         SELECT b.run_id FROM clean b WHERE b.item = c.item AND b.v IS NOT NULL ORDER BY b.v DESC, b.run_id LIMIT 1
       ) END AS is_best
FROM clean c
WHERE EXISTS (SELECT 1 FROM clean k WHERE k.item = c.item AND (k.p IS NOT NULL OR k.v IS NOT NULL))
