WITH first_steps AS (
    SELECT f.*, t_pos + 1 AS t_pos FROM issued f JOIN times ON valid_time = init_time
    WHERE step = 1 AND split = 'val' AND split_pos = 24 AND split_size > 25
)
SELECT model_name, latitude, longitude, if(longitude < 0, longitude + 360, longitude) AS lon360,
       s.u10 AS target_u10, if(isfinite(f.u10), f.u10, NULL) AS predicted_u10
FROM (SELECT DISTINCT model_name, t_pos FROM first_steps)
JOIN series s USING (t_pos)
LEFT JOIN first_steps f USING (model_name, latitude, longitude)
