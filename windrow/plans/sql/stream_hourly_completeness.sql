WITH arrivals AS (
    SELECT valid_time, min(loaded_at) AS arrived_at,
           row_number() OVER (PARTITION BY valid_time ORDER BY min(loaded_at)) AS so_far
    FROM stored JOIN statics USING (latitude, longitude)
    WHERE u10 + v10 IS NOT NULL GROUP BY valid_time, latitude, longitude
)
SELECT valid_time, count(arrived_at) AS arrived_points,
       (SELECT count(*) FROM statics) - count(arrived_at) AS missing_points,
       min(arrived_at) FILTER (10 * so_far >= 9 * (SELECT count(*) FROM statics)) AS ready_at
FROM times LEFT JOIN arrivals USING (valid_time) GROUP BY valid_time
