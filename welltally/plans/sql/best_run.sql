-- uses: run_summary
WITH finished AS (
    SELECT *, coalesce(run_name = 'rf_regression_oil_next', false) AS usual,
           row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC, run_id) AS nth
    FROM run_summary
    WHERE run_status = 'FINISHED'
), winners AS (
    SELECT * FROM finished
    WHERE rmse IS NOT NULL AND (usual OR nth <= 100)
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY usual DESC, rmse, nth) = 1
)
SELECT experiment_id,
       CASE WHEN usual THEN 'name' WHEN NOT usual THEN 'fallback' ELSE 'none' END AS chosen_by,
       run_id, rmse, artifact_path || '/model_regression' AS model_path
FROM (SELECT DISTINCT experiment_id FROM run_summary)
LEFT JOIN winners USING (experiment_id)
