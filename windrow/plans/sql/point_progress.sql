SELECT latitude, longitude, min(valid_time) AS first_time, max(valid_time) AS last_time,
       count(*) AS stored_rows, count(DISTINCT valid_time) AS stored_times,
       last(u10 ORDER BY valid_time, obs_id) AS last_u10,
       last(v10 ORDER BY valid_time, obs_id) AS last_v10,
       date_sub('hour', max(valid_time), (SELECT max(valid_time) FROM stored)) AS hours_behind
FROM stored GROUP BY latitude, longitude
