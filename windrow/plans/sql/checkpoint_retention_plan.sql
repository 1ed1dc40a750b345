WITH saved AS (
    SELECT *, name LIKE 'model-%' AND file_path NOT LIKE '%last%' AS competes,
           try_cast(regexp_extract(replace(name, '.ckpt', ''), '[^-=]*$') AS DOUBLE) AS loss
    FROM listed
    WHERE name LIKE '%.ckpt'
)
SELECT experiment_id, file_path, size_bytes,
       CASE WHEN competes AND isfinite(loss) AND row_number() OVER by_loss = 1 THEN 'best'
            WHEN name = 'last.ckpt' THEN 'rolling'
            WHEN competes AND regexp_full_match(name, 'model-\d+-\d+\.\d+\.ckpt') THEN 'surplus'
            ELSE 'unscored' END AS verdict
FROM saved
WINDOW by_loss AS (PARTITION BY experiment_id, folder, competes
                   ORDER BY if(isfinite(loss), loss, 'inf'::DOUBLE), file_path)
