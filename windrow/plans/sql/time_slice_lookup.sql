SELECT valid_time, latitude, longitude, t2m, u10, v10, msl,
       sqrt(u10 * u10 + v10 * v10) AS wind_speed
FROM readings WHERE valid_time IN (SELECT init_time FROM forecasts)
