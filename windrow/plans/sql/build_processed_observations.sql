SELECT valid_time, latitude, longitude, t2m, u10, v10, msl, sp, d2m, z, lsm,
       z::FLOAT / 9.80665::FLOAT AS elevacion_m,
       date_sub('hour', min(valid_time) OVER (), valid_time)::INT AS time_idx,
       (dense_rank() OVER (ORDER BY first_time, latitude, longitude) - 1)::INT AS location_id
FROM (SELECT *, min(valid_time) OVER (PARTITION BY latitude, longitude) AS first_time FROM readings)
