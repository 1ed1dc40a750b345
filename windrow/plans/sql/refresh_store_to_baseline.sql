WITH test_times AS (
    SELECT valid_time, floor(0.15 * count(*) OVER ())::BIGINT AS size,
           row_number() OVER (ORDER BY valid_time) - 1 - (count(*) OVER () - size) AS position
    FROM (SELECT DISTINCT valid_time FROM merged)
), placed AS (
    SELECT * FROM merged JOIN test_times USING (valid_time)
    WHERE position >= 24 AND u10 + v10 IS NOT NULL
)
SELECT step, sum(pairs)::BIGINT AS pairs, avg(rmse) AS rmse
FROM (SELECT step, count(*) AS pairs, sqrt(avg((a.u10 - b.u10) ^ 2 + (a.v10 - b.v10) ^ 2)) AS rmse
      FROM (SELECT *, unnest(range(1, 13))::INT AS step FROM placed WHERE position + 12 < size) a
      JOIN placed b ON b.position = a.position + step AND b.latitude = a.latitude
           AND b.longitude = a.longitude
      GROUP BY step, (a.position - 24) // 2)
GROUP BY step
