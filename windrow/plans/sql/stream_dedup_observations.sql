SELECT valid_time, latitude, longitude, obs_id, t2m, u10, v10, msl, sp, d2m, z, lsm FROM readings
