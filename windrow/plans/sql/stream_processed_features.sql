WITH loads AS (
    SELECT *, loaded_at::DATE AS load_date FROM stored
), marks AS (
    SELECT load_date, (SELECT max(valid_time) FROM loads e WHERE e.load_date < d.load_date) AS mark
    FROM (SELECT DISTINCT load_date FROM loads) d
)
SELECT valid_time, latitude, longitude, obs_id, load_date, u10, v10,
       z::FLOAT / 9.80665::FLOAT AS elevacion_m,
       date_sub('hour', min(valid_time) OVER (), valid_time)::INT AS time_idx
FROM loads JOIN marks USING (load_date)
WHERE mark IS NULL OR valid_time > mark
QUALIFY row_number() OVER (PARTITION BY valid_time, latitude, longitude ORDER BY obs_id DESC) = 1
