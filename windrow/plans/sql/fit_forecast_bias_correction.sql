WITH samples AS (
    SELECT model_name, step, is_fit, unnest(['10u', '10v']) AS variable,
           unnest([u10, v10]) AS forecast,
           unnest([observed_u, observed_v]) AS observed
    FROM (SELECT *, dense_rank() OVER (PARTITION BY model_name ORDER BY init_time)
                    <= 7 * count(DISTINCT init_time) OVER (PARTITION BY model_name) // 10 AS is_fit
          FROM paired)
), fitted AS (
    SELECT model_name, step, variable, count(*) AS fit_pairs,
           regr_slope(observed, forecast) AS slope,
           regr_intercept(observed, forecast) AS intercept
    FROM samples WHERE is_fit GROUP BY ALL HAVING min(forecast) < max(forecast)
)
SELECT model_name, step, variable, fit_pairs, slope, intercept,
       sqrt(avg((forecast - observed) ^ 2) FILTER (NOT is_fit)) AS rmse_before,
       sqrt(avg((slope * forecast + intercept - observed) ^ 2) FILTER (NOT is_fit)) AS rmse_after
FROM fitted JOIN samples USING (model_name, step, variable)
GROUP BY model_name, step, variable, fit_pairs, slope, intercept
