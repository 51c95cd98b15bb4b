WITH latest_metrics AS (
    SELECT * FROM run_metrics
    WHERE isfinite(metric_value)
    QUALIFY row_number() OVER (
        PARTITION BY run_id, metric_name ORDER BY logged_at DESC, metric_value DESC
    ) = 1
)
SELECT run_id, experiment_id, run_name, run_status,
       make_timestamp(epoch_us(r.start_time)) AS start_time, n_estimators, artifact_path,
       max(metric_value) FILTER (metric_name = 'rmse') AS rmse,
       max(metric_value) FILTER (metric_name = 'auc') AS auc,
       max(metric_value) FILTER (metric_name = 'f1') AS f1
FROM model_runs r
LEFT JOIN latest_metrics USING (run_id)
GROUP BY ALL
