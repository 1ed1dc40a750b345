WITH bounds AS (
    SELECT min(latitude) AS south, min(longitude) AS west,
           ceil((max(latitude) + 0.125 - min(latitude)) / 0.25)::INT AS height,
           ceil((max(longitude) + 0.125 - min(longitude)) / 0.25)::INT AS width
    FROM points
), grid AS (
    SELECT (i // width)::INT AS lat_idx, (i % width)::INT AS lon_idx,
           round(south + 0.25 * lat_idx, 2) AS latitude,
           round(west + 0.25 * lon_idx, 2) AS longitude
    FROM (SELECT *, unnest(range(height * width)) AS i FROM bounds)
)
SELECT lat_idx, lon_idx, latitude, longitude, count(obs_id) AS stored_times,
       count(obs_id) / (SELECT count(*) FROM times) AS coverage
FROM grid LEFT JOIN readings USING (latitude, longitude)
GROUP BY lat_idx, lon_idx, latitude, longitude
