SELECT model_name, batch_idx, count(*)::INT AS step_count, sum(wind) AS wind_loss,
       sum(other) AS other_loss,
       sum(wind + 0.1 * other) AS loss
FROM (SELECT model_name, batch_idx, step, avg(du ^ 2) + avg(dv ^ 2) AS wind,
             avg(dt ^ 2) + avg((dp / 500) ^ 2) AS other
      FROM test_errors WHERE is_whole GROUP BY ALL)
GROUP BY model_name, batch_idx
