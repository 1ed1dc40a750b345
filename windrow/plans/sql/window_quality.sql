SELECT split, window_idx, min(valid_time) AS past_time, init_time, max(valid_time) AS last_time,
       bool_and(valid_time = init_time + to_hours(shift)) AS on_clock,
       count(*) FILTER (wind_filled) AS filled_cells,
       count(*) FILTER (wind_filled) / count(*) AS filled_share
FROM (SELECT *, unnest([-24] || range(13)) AS shift FROM starts)
JOIN series s ON s.t_pos = init_pos + shift
JOIN (SELECT t_pos, valid_time FROM times) USING (t_pos)
GROUP BY split, window_idx, init_time
