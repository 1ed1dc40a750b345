SELECT valid_time, latitude, longitude, coalesce(r.t2m, 0) AS t2m, coalesce(r.u10, 0) AS u10,
       coalesce(r.v10, 0) AS v10, coalesce(r.msl, 0) AS msl, obs_id IS NOT NULL AS observed,
       (4 - list_count([r.t2m, r.u10, r.v10, r.msl]))::INT AS filled_values
FROM (SELECT *, unnest((SELECT list(valid_time) FROM times)) AS valid_time FROM cells)
LEFT JOIN readings r USING (valid_time, latitude, longitude)
