SELECT model_name, step, valid_time::DATE AS valid_date, count(*) AS pairs,
       sqrt(avg((f.u10 - o.u10) ^ 2 + (f.v10 - o.v10) ^ 2)) AS rmse,
       avg(abs(f.u10 - o.u10) + abs(f.v10 - o.v10)) AS mae
FROM issued f
JOIN winds o ON valid_time = init_time + to_hours(step) AND o.latitude = f.latitude
     AND o.longitude = f.longitude
WHERE step BETWEEN 1 AND 12 AND isfinite(f.u10) AND isfinite(f.v10)
GROUP BY ALL
