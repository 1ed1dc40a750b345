WITH owed AS (
    SELECT latitude, longitude, last_time, unnest(generate_series(
        TIMESTAMP '2024-01-01', least((SELECT max(valid_time) FROM stored),
                                      TIMESTAMP '2025-12-31 23:00:00'),
        INTERVAL 1 HOUR)) AS valid_time
    FROM (SELECT latitude, longitude, max(valid_time) AS last_time FROM stored GROUP BY ALL)
)
SELECT latitude, longitude, block_start, count(*) AS expected_hours,
       count(*) - count(obs_id) AS missing_hours,
       min(valid_time) FILTER (obs_id IS NULL) AS first_missing,
       max(valid_time) FILTER (obs_id IS NULL) AS last_missing,
       max(last_time) >= block_start AS skipped_on_restart
FROM (SELECT *, DATE '2024-01-01'
                + ((valid_time::DATE - DATE '2024-01-01') // 32 * 32)::INT AS block_start
      FROM owed)
LEFT JOIN readings USING (valid_time, latitude, longitude)
GROUP BY latitude, longitude, block_start HAVING missing_hours > 0
