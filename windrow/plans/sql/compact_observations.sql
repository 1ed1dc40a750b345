SELECT valid_time, latitude, longitude, obs_id, t2m, u10, v10, msl, sp, d2m, z, lsm, copies, revised
FROM readings
JOIN (SELECT valid_time, latitude, longitude, count(*) AS copies,
             count(DISTINCT [t2m, u10, v10, msl, sp, d2m]) > 1 AS revised
      FROM stored GROUP BY ALL) USING (valid_time, latitude, longitude)
