SELECT valid_time, latitude, longitude, t2m, u10, v10, msl, sp, d2m, z, lsm
FROM observations WHERE valid_time > TIMESTAMP '2024-01-31 23:00:00'
