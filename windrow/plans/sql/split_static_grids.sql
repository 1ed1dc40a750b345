SELECT split, latitude, longitude, valid_time AS source_time,
       if(longitude < 0, longitude + 360, longitude) AS lon360,
       coalesce(z / 9.80665 / 1000, 0)::FLOAT AS elevation_km, coalesce(lsm, 0)::FLOAT AS lsm
FROM (SELECT *, unnest((SELECT list(valid_time) FROM times WHERE split_pos = 0)) AS valid_time
      FROM cells)
JOIN times USING (valid_time)
LEFT JOIN readings USING (valid_time, latitude, longitude)
