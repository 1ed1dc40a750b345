WITH days AS (
    SELECT latitude, longitude, valid_time::DATE AS day, count(DISTINCT (u10, v10)) = 1 AS stuck
    FROM winds
    GROUP BY latitude, longitude, day
    HAVING count(*) >= 18
)
SELECT latitude, longitude, count(*) AS judged_days, count(*) FILTER (stuck) AS stuck_days,
       min(day) FILTER (stuck) AS first_stuck, max(day) FILTER (stuck) AS last_stuck
FROM days
GROUP BY latitude, longitude
HAVING stuck_days > 0
