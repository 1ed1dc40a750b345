SELECT model_name,
       row_number() OVER (PARTITION BY model_name ORDER BY round(rmse, 9) DESC,
                          init_time)::INT AS place,
       init_time, pairs, rmse, step AS worst_step, latitude, longitude
FROM (SELECT *, count(*) OVER one_start AS pairs, sqrt(avg(error) OVER one_start) AS rmse
      FROM paired
      WINDOW one_start AS (PARTITION BY model_name, init_time)
      QUALIFY row_number() OVER (one_start ORDER BY round(error, 9) DESC, step, latitude,
                                 longitude) = 1)
QUALIFY place <= 10
