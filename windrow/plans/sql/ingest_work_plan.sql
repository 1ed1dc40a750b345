WITH planned AS (
    SELECT 36 + 0.25::DOUBLE * (i // 57) AS latitude, -10 + 0.25::DOUBLE * (i % 57) AS longitude
    FROM range(33 * 57) r(i)
    UNION SELECT * FROM points
), blocks AS (
    SELECT *, DATE '2024-01-01' + 32 * unnest(range(23))::INT AS block_start FROM planned
)
SELECT latitude, longitude, block_start, least(block_start + 31, DATE '2025-12-31') AS block_end,
       last_time,
       block_start || '/' || block_end AS request_range,
       block_start || 'T00:00:00UTC' AS range_from, block_end || 'T23:59:59UTC' AS range_to
FROM blocks
LEFT JOIN (SELECT latitude, longitude, max(valid_time) AS last_time FROM stored GROUP BY ALL)
     USING (latitude, longitude)
WHERE last_time IS NULL OR last_time < block_start
