SELECT split, forecast_hours, count(valid_time) AS times, min(valid_time) AS first_time,
       max(valid_time) AS last_time,
       greatest(count(valid_time) - 24 - forecast_hours, 0) AS windows,
       (windows + 1) // 2 AS batches
FROM (SELECT split, unnest([1, 6, 12]) AS forecast_hours
      FROM unnest(['train', 'val', 'test']) s(split))
LEFT JOIN times USING (split) GROUP BY split, forecast_hours
