SELECT latitude, longitude, coalesce(e.z, s.z) AS z, coalesce(e.lsm, s.lsm) AS lsm,
       s.z AS old_z, s.lsm AS old_lsm,
       CASE WHEN s.z IS NULL THEN 'inserted' WHEN e.z IS NULL THEN 'kept'
            WHEN e.z = s.z AND e.lsm = s.lsm THEN 'unchanged' ELSE 'updated' END AS outcome
FROM statics s FULL JOIN edition e USING (latitude, longitude)
