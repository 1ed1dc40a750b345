SELECT split, latitude, longitude, variable, count(value) AS value_count,
       coalesce(avg(value), 0)::FLOAT AS mean,
       if(min(value) < max(value), stddev_pop(value), 1)::FLOAT AS std
FROM (SELECT *, unnest(['2t', '10u', '10v', 'msl']) AS variable
      FROM (SELECT *, unnest((SELECT list(DISTINCT split) FROM times)) AS split FROM cells))
LEFT JOIN variable_values USING (split, latitude, longitude, variable)
GROUP BY split, latitude, longitude, variable
