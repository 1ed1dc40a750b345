SELECT valid_time, t_pos, split, split_pos, count(*) AS points
FROM times JOIN readings USING (valid_time) GROUP BY ALL
