WITH first_run AS (
    SELECT *, 1 AS run_no FROM stored WHERE loaded_at < TIMESTAMP '2024-01-20'
), both_runs AS (
    SELECT * FROM first_run
    UNION ALL
    SELECT *, 2 FROM stored
    WHERE coalesce(valid_time > (SELECT max(valid_time) FROM first_run), true)
)
SELECT valid_time, latitude, longitude, obs_id, run_no, z::FLOAT / 9.80665::FLOAT AS elevacion_m,
       date_sub('hour', min(valid_time) OVER (), valid_time)::INT AS time_idx,
       (dense_rank() OVER (ORDER BY first_time, latitude, longitude) - 1)::INT AS location_id
FROM (SELECT *, min(valid_time) OVER (PARTITION BY latitude, longitude) AS first_time FROM both_runs
      QUALIFY row_number() OVER (PARTITION BY valid_time, latitude, longitude
                                 ORDER BY obs_id DESC) = 1)
