SELECT model_name, step, hour(valid_time)::INT AS hour_of_day, count(*) AS pairs,
       sqrt(avg(error)) AS rmse,
       avg(abs(du) + abs(dv)) AS mae
FROM paired GROUP BY ALL
