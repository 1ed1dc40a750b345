SELECT init_time, step, model_name, pairs, rmse, pairs / covered AS coverage,
       row_number() OVER (PARTITION BY init_time, step ORDER BY round(rmse, 9),
                          model_name)::INT AS place
FROM (SELECT init_time, step, model_name, count(*) AS pairs, sqrt(avg(error)) AS rmse FROM paired
      GROUP BY ALL)
JOIN (SELECT init_time, step, count(DISTINCT (latitude, longitude)) AS covered FROM paired
      GROUP BY ALL)
     USING (init_time, step)
