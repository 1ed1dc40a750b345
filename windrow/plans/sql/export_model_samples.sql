WITH tiled AS (
    SELECT *, ((dense_rank() OVER (ORDER BY latitude DESC) - 1) // 32)::INT AS tile_row,
           ((dense_rank() OVER (ORDER BY longitude) - 1) // 56)::INT AS tile_col
    FROM cells
), grid_rows AS (
    SELECT t_pos, tile_row, tile_col, variable, latitude,
           list(coalesce(value, 0)::FLOAT ORDER BY (longitude + 360) % 360, longitude) AS grid_row
    FROM (SELECT *, unnest(['2t', '10u', '10v', 'msl']) AS variable
          FROM (SELECT *, unnest(range((SELECT count(*) FROM times))) AS t_pos FROM tiled))
    LEFT JOIN variable_values USING (t_pos, latitude, longitude, variable)
    GROUP BY ALL
), grids AS (
    SELECT t_pos, tile_row, tile_col, variable, list(grid_row ORDER BY latitude DESC) AS grid
    FROM grid_rows GROUP BY ALL
)
SELECT split, window_idx, tile_row, tile_col, variable, init_time,
       list(grid ORDER BY shift) FILTER (shift <= 0) AS inputs,
       list(grid ORDER BY shift) FILTER (shift > 0) AS targets
FROM (SELECT *, unnest([-24] || range(13)) AS shift FROM starts)
JOIN grids ON t_pos = init_pos + shift
GROUP BY ALL
