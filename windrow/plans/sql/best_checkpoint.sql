SELECT experiment_id, folder, file_id, file_path, if(isfinite(loss), loss, 'inf'::DOUBLE) AS score,
       count(*) OVER one_folder AS candidates,
       count(*) FILTER (loss IS NULL OR NOT isfinite(loss)) OVER one_folder AS unscored
FROM (SELECT *, try_cast(string_split(string_split(replace(name, '.ckpt', ''), '-')[-1],
                                      '=')[-1] AS DOUBLE) AS loss
      FROM listed WHERE name LIKE 'model-%.ckpt' AND file_path NOT LIKE '%last%')
WINDOW one_folder AS (PARTITION BY experiment_id, folder)
QUALIFY row_number() OVER (one_folder ORDER BY score, file_path) = 1
