WITH samples AS (
    SELECT a.latitude, a.longitude, a.variable, step, a.split, a.value AS past, b.value AS present,
           c.value AS target
    FROM (SELECT *, unnest(range(1, 13))::INT AS step FROM variable_values
          WHERE variable IN ('10u', '10v')) a
    JOIN variable_values b ON b.t_pos = a.t_pos + 24 AND b.variable = a.variable
                          AND b.latitude = a.latitude AND b.longitude = a.longitude
    JOIN variable_values c ON c.t_pos = a.t_pos + 24 + step AND c.variable = a.variable
                          AND c.split = a.split
                          AND c.latitude = a.latitude AND c.longitude = a.longitude
    WHERE a.value + b.value + c.value IS NOT NULL
), fitted AS (
    SELECT latitude, longitude, variable, step, train_samples,
           (pp * nt - np * pt) / (nn * pp - np * np) AS now_weight,
           (nn * pt - np * nt) / (nn * pp - np * np) AS past_weight,
           t - now_weight * n - past_weight * p AS intercept
    FROM (SELECT latitude, longitude, variable, step, count(*) AS train_samples, avg(present) AS n,
                 avg(past) AS p, avg(target) AS t, regr_sxy(present, present) + 1 AS nn,
                 regr_sxy(past, past) + 1 AS pp, regr_sxy(present, past) AS np,
                 regr_sxy(present, target) AS nt, regr_sxy(past, target) AS pt
          FROM samples WHERE split = 'train' GROUP BY ALL)
)
SELECT latitude, longitude, variable, step, train_samples, now_weight, past_weight, intercept,
       sqrt(avg((now_weight * present + past_weight * past + intercept - target) ^ 2)
            FILTER (split = 'val')) AS val_rmse
FROM fitted JOIN samples USING (latitude, longitude, variable, step)
GROUP BY latitude, longitude, variable, step, train_samples, now_weight, past_weight, intercept
