-- uses: gold_features_ml, training_rows
WITH monthly AS (
    SELECT mes, feature, count(amount) AS n_values, count(*) - count(amount) AS n_nulls,
           avg(amount) AS mean_value
    FROM gold_features_ml
    UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS('_(lag|ma|std)[0-9]$')))
    WHERE mes IS NOT NULL
    GROUP BY mes, feature
), trained AS (
    SELECT feature, avg(amount) AS centre, stddev_samp(amount) AS spread
    FROM training_rows UNPIVOT (amount FOR feature IN (COLUMNS('_(lag|ma|std)[0-9]$')))
    GROUP BY feature
    HAVING count(DISTINCT amount) > 1
)
SELECT monthly.*, (mean_value - centre) / spread AS drift
FROM monthly
LEFT JOIN trained USING (feature)
