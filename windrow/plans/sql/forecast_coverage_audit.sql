SELECT model_name, init_time, step, (SELECT count(*) FROM points) AS expected_points,
       (SELECT count(*) FROM points) - count(forecast_id) AS absent_points,
       count(*) FILTER (NOT is_whole) AS bad_points
FROM (SELECT *, unnest(['tuned', 'base']) AS model_name FROM start_steps WHERE split = 'test')
LEFT JOIN (SELECT * FROM issued JOIN points USING (latitude, longitude))
     USING (model_name, init_time, step)
GROUP BY model_name, init_time, step
HAVING count(*) FILTER (is_whole) < (SELECT count(*) FROM points)
