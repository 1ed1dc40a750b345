SELECT *, ceil(epoch(after_gap - before_gap) / 3600)::BIGINT - 1 AS missing_hours,
       NOT EXISTS (SELECT 1 FROM times WHERE valid_time > before_gap
                          AND valid_time < after_gap) AS everywhere
FROM (SELECT latitude, longitude, valid_time AS before_gap,
             lead(valid_time) OVER (PARTITION BY latitude, longitude
                                    ORDER BY valid_time) AS after_gap
      FROM readings)
WHERE after_gap > before_gap + INTERVAL 1 HOUR
