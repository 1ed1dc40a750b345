SELECT *, 100 * (rmse_persist - rmse_model) / nullif(rmse_persist, 0) AS skill
FROM (SELECT model_name,
             CASE WHEN lsm IS NULL THEN 'unknown' WHEN lsm < 0.5 THEN 'sea'
                  WHEN z / 9.80665 >= 1000 THEN 'highland' ELSE 'lowland' END AS terrain,
             step, count(*) AS pairs, sqrt(avg(error)) AS rmse_model,
             sqrt(avg(persist_error)) AS rmse_persist
      FROM paired LEFT JOIN statics USING (latitude, longitude)
      WHERE persist_error IS NOT NULL GROUP BY ALL)
