SELECT valid_time::DATE AS valid_date, count(*) AS stored_rows,
       count(DISTINCT (latitude, longitude)) AS points,
       count(DISTINCT valid_time) AS times, count(*) FILTER (counts) AS readings,
       count(*) FILTER (counts AND u10 + v10 IS NULL) AS null_wind,
       count(*) FILTER (counts AND z + lsm IS NULL) AS null_static,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM (SELECT *, obs_id IN (SELECT obs_id FROM readings) AS counts FROM stored)
GROUP BY 1
