WITH RECURSIVE states AS (
    SELECT init_time, 0 AS step, b.latitude, b.longitude, [a.t2m, a.u10, a.v10, a.msl] AS earlier,
           [b.t2m, b.u10, b.v10, b.msl] AS state
    FROM starts
    JOIN series b ON b.t_pos = init_pos
    JOIN series a ON a.t_pos = init_pos - 24 AND a.latitude = b.latitude
         AND a.longitude = b.longitude
    WHERE split = 'test'
    UNION ALL
    SELECT init_time, step + 1, latitude, longitude, state,
           [0.9 * state[i] + 0.1 * earlier[i] FOR i IN [1, 2, 3, 4]]
    FROM states WHERE step < 12
)
SELECT init_time, step, latitude, longitude, state[1] AS t2m, state[2] AS u10, state[3] AS v10,
       state[4] AS msl
FROM states WHERE step > 0
