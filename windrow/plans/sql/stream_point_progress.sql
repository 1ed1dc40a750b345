SELECT latitude, longitude, min(valid_time) AS first_time, max(valid_time) AS last_time,
       max(loaded_at) AS last_loaded, count(*) AS stored_rows
FROM stored GROUP BY ALL
