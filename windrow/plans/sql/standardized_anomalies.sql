SELECT valid_time, latitude, longitude, split,
       max(anomaly) FILTER (variable = '2t') AS t2m_anomaly,
       max(anomaly) FILTER (variable = '10u') AS u10_anomaly,
       max(anomaly) FILTER (variable = '10v') AS v10_anomaly,
       max(anomaly) FILTER (variable = 'msl') AS msl_anomaly
FROM (SELECT *, (value - coalesce(mean, 0)) / coalesce(std, 1) AS anomaly
      FROM variable_values
      LEFT JOIN (SELECT latitude, longitude, variable, avg(value) AS mean,
                        if(min(value) < max(value), stddev_pop(value), 1) AS std
                 FROM variable_values WHERE split = 'train' GROUP BY ALL)
                      USING (latitude, longitude, variable))
GROUP BY ALL
