SELECT variable, count(value) AS value_count, avg(value) AS mean,
       if(min(value) = max(value), 1, stddev_pop(value)) AS std
FROM unnest(['2t', '10u', '10v', 'msl']) v(variable) LEFT JOIN variable_values USING (variable)
GROUP BY variable
