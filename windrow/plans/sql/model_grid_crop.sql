SELECT valid_time, latitude, longitude, lat_idx, lon_idx, lon360,
       (dense_rank() OVER (ORDER BY lon360, longitude) - 1)::INT AS model_lon_idx, t2m, u10, v10,
       msl
FROM (SELECT *, (dense_rank() OVER (ORDER BY latitude DESC) - 1)::INT AS lat_idx,
             (dense_rank() OVER (ORDER BY longitude) - 1)::INT AS lon_idx,
             if(longitude < 0, longitude + 360, longitude) AS lon360
      FROM readings)
WHERE lat_idx < 32 AND lon_idx < 56
