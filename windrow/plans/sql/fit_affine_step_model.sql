WITH samples AS (
    SELECT a.variable, a.split, a.value AS past, b.value AS present, c.value AS target
    FROM variable_values a
    JOIN variable_values b ON b.t_pos = a.t_pos + 24 AND b.variable = a.variable
                          AND b.latitude = a.latitude AND b.longitude = a.longitude
    JOIN variable_values c ON c.t_pos = a.t_pos + 25 AND c.variable = a.variable
                          AND c.split = a.split
                          AND c.latitude = a.latitude AND c.longitude = a.longitude
    WHERE a.value + b.value + c.value IS NOT NULL
), fitted AS (
    SELECT variable, (pp * nt - np * pt) / (nn * pp - np * np) AS now_weight,
           (nn * pt - np * nt) / (nn * pp - np * np) AS past_weight,
           t - now_weight * n - past_weight * p AS intercept
    FROM (SELECT variable, avg(present) AS n, avg(past) AS p, avg(target) AS t,
                 var_pop(present) AS nn,
                 var_pop(past) AS pp, covar_pop(present, past) AS np,
                 covar_pop(present, target) AS nt,
                 covar_pop(past, target) AS pt
          FROM samples WHERE split = 'train' GROUP BY variable
          HAVING min(present) < max(present) AND min(past) < max(past))
    WHERE nn * pp - np * np > 1e-12 * nn * pp
)
SELECT variable, now_weight, past_weight, intercept,
       count(*) FILTER (split = 'train') AS train_samples,
       count(*) FILTER (split = 'val') AS val_samples,
       sqrt(avg((now_weight * present + past_weight * past + intercept - target) ^ 2)
            FILTER (split = 'val')) AS val_rmse,
       sqrt(avg((present - target) ^ 2) FILTER (split = 'val')) AS persist_rmse
FROM unnest(['2t', '10u', '10v', 'msl']) v(variable)
LEFT JOIN fitted USING (variable) LEFT JOIN samples USING (variable)
GROUP BY variable, now_weight, past_weight, intercept
