SELECT model_name, init_time,
       CASE WHEN age > 1 THEN 'superseded'
            WHEN step NOT BETWEEN 1 AND 12 THEN 'bad_step'
            WHEN t.valid_time IS NULL THEN 'unknown_start'
            WHEN p.latitude IS NULL THEN 'off_grid'
            WHEN NOT is_whole THEN 'bad_value' ELSE 'accepted' END AS status,
       count(*) AS row_count, min(forecast_id) AS first_id
FROM ranked_forecasts f
LEFT JOIN times t ON t.valid_time = f.init_time
LEFT JOIN points p ON p.latitude = f.latitude AND p.longitude = f.longitude
GROUP BY 1, 2, 3
