SELECT model_name, step, latitude, longitude, count(*) AS pairs, sqrt(avg(error)) AS rmse,
       avg(abs(du) + abs(dv)) AS mae, avg(du) AS bias_u, avg(dv) AS bias_v
FROM paired GROUP BY ALL
