WITH maes AS (
    SELECT * FROM result_values WHERE score = 'mae_tuned' AND value IS NOT NULL
), judged AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM maes
    JOIN (SELECT file_id, step, quantile_cont(value, 0.25) AS q1,
                 quantile_cont(value, 0.5) AS median,
                 quantile_cont(value, 0.75) AS q3 FROM maes GROUP BY ALL) USING (file_id, step)
)
SELECT file_id, step, count(*) AS batches, q1, median, q3,
       least(min(value) FILTER (inside), q1) AS whisker_low,
       greatest(max(value) FILTER (inside), q3) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM judged GROUP BY file_id, step, q1, median, q3
