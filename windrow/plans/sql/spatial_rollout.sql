WITH RECURSIVE states AS (
    SELECT init_time, 0 AS step, round(b.latitude * 100)::INT AS y,
           round(b.longitude * 100)::INT AS x,
           [a.t2m, a.u10, a.v10, a.msl] AS earlier, [b.t2m, b.u10, b.v10, b.msl] AS state
    FROM starts
    JOIN series b ON b.t_pos = init_pos
    JOIN series a ON a.t_pos = init_pos - 24 AND a.latitude = b.latitude
         AND a.longitude = b.longitude
    WHERE split = 'test'
    UNION ALL
    SELECT c.init_time, c.step + 1, c.y, c.x, c.state,
           [0.7 * c.state[i] + 0.1 * c.earlier[i]
            + 0.2 * coalesce(list_avg([n.state[i], s.state[i], e.state[i], w.state[i]]), c.state[i])
            FOR i IN [1, 2, 3, 4]]
    FROM states c
    LEFT JOIN states n ON n.init_time = c.init_time AND n.y = c.y + 25 AND n.x = c.x
    LEFT JOIN states s ON s.init_time = c.init_time AND s.y = c.y - 25 AND s.x = c.x
    LEFT JOIN states e ON e.init_time = c.init_time AND e.y = c.y AND e.x = c.x + 25
    LEFT JOIN states w ON w.init_time = c.init_time AND w.y = c.y AND w.x = c.x - 25
    WHERE c.step < 12
)
SELECT init_time, step, y / 100 AS latitude, x / 100 AS longitude,
       state[1] AS t2m, state[2] AS u10, state[3] AS v10, state[4] AS msl
FROM states WHERE step > 0
