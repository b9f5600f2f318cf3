-- The twenty production runs with the highest ROC AUC.
SELECT CAST(row_number() OVER (ORDER BY metrics.auc_roc DESC, run_id) AS INTEGER) AS rank,
       run_id, name, started_at, metrics.auc_roc AS metric_value
FROM experiment_runs
WHERE list_contains(tags, 'production') AND metrics.auc_roc IS NOT NULL AND NOT isnan(metrics.auc_roc)
ORDER BY rank LIMIT 20
