SELECT obs_id, valid_time, latitude, longitude, coalesce(o.z, s.z) AS z,
       coalesce(o.lsm, s.lsm) AS lsm,
       static_id IS NOT NULL AS repaired
FROM stored o LEFT JOIN statics s USING (latitude, longitude)
WHERE o.z IS NULL OR o.lsm IS NULL
