-- Definitions that several statements share. Each may use those above it.

stored AS (
    SELECT * REPLACE (round_even(latitude, 2) + 0 AS latitude,
                      round_even(longitude, 2) + 0 AS longitude)
    FROM observations
)

readings AS (
    SELECT * FROM stored
    QUALIFY row_number() OVER (PARTITION BY valid_time, latitude, longitude
                               ORDER BY obs_id DESC) = 1
)

winds AS (
    SELECT * FROM readings WHERE u10 IS NOT NULL AND v10 IS NOT NULL
)

points AS (
    SELECT DISTINCT latitude, longitude FROM stored
)

cells AS (
    SELECT latitude, unnest((SELECT list(DISTINCT longitude) FROM points)) AS longitude
    FROM (SELECT DISTINCT latitude FROM points)
)

times AS (
    SELECT valid_time, t_pos, split, t_pos - min(t_pos) OVER (PARTITION BY split) AS split_pos,
           count(*) OVER (PARTITION BY split) AS split_size
    FROM (
        SELECT *, CASE WHEN t_pos >= rest THEN 'test'
                       WHEN t_pos >= floor(0.7::DOUBLE * rest) THEN 'val' ELSE 'train' END AS split
        FROM (
            SELECT valid_time, row_number() OVER (ORDER BY valid_time) - 1 AS t_pos,
                   count(*) OVER () - floor(0.15 * count(*) OVER ()) AS rest
            FROM (SELECT DISTINCT valid_time FROM observations)))
)

starts AS (
    SELECT split, (split_pos - 24)::INT AS window_idx, ((split_pos - 24) // 2)::INT AS batch_idx,
           valid_time AS init_time, t_pos AS init_pos
    FROM times WHERE split_pos >= 24 AND split_pos + 12 < split_size
)

start_steps AS (
    SELECT *, unnest(range(1, 13))::INT AS step FROM starts
)

series AS (
    SELECT k.*, coalesce(t2m, 0) AS t2m, coalesce(u10, 0) AS u10, coalesce(v10, 0) AS v10,
           coalesce(msl, 0) AS msl, r.u10 IS NULL OR r.v10 IS NULL AS wind_filled
    FROM (SELECT *, unnest(range((SELECT count(*) FROM times))) AS t_pos FROM points) k
    JOIN times t USING (t_pos)
    LEFT JOIN readings r USING (valid_time, latitude, longitude)
)

variable_values AS (
    SELECT t.*, latitude, longitude, unnest(['2t', '10u', '10v', 'msl']) AS variable,
           unnest([t2m, u10, v10, msl]) AS value
    FROM readings JOIN times t USING (valid_time)
)

persistence_batches AS (
    SELECT split, batch_idx, step, count(DISTINCT window_idx)::INT AS windows,
           sqrt(avg((a.u10 - b.u10) ^ 2 + (a.v10 - b.v10) ^ 2)) AS rmse,
           avg(abs(a.u10 - b.u10) + abs(a.v10 - b.v10)) AS mae
    FROM start_steps
    JOIN series a ON a.t_pos = init_pos
    JOIN series b ON b.t_pos = init_pos + step AND b.latitude = a.latitude
         AND b.longitude = a.longitude
    GROUP BY ALL
)

climatology_batches AS (
    SELECT split, batch_idx, step,
           sqrt(avg((coalesce(u, 0) - u10) ^ 2 + (coalesce(v, 0) - v10) ^ 2)) AS rmse,
           avg(abs(coalesce(u, 0) - u10) + abs(coalesce(v, 0) - v10)) AS mae
    FROM start_steps
    JOIN series ON t_pos = init_pos + step
    LEFT JOIN (SELECT latitude, longitude, avg(u10) AS u, avg(v10) AS v
               FROM readings JOIN times USING (valid_time) WHERE split = 'train' GROUP BY ALL)
         USING (latitude, longitude)
    GROUP BY ALL
)

ranked_forecasts AS (
    SELECT *, row_number() OVER (
        PARTITION BY model_name, init_time, step, latitude, longitude
        ORDER BY forecast_id DESC) AS age,
        coalesce(isfinite(t2m) AND isfinite(u10) AND isfinite(v10) AND isfinite(msl),
                 false) AS is_whole
    FROM (SELECT * REPLACE (round_even(latitude, 2) + 0 AS latitude,
                            round_even(longitude, 2) + 0 AS longitude)
          FROM forecasts)
)

issued AS (
    SELECT * FROM ranked_forecasts WHERE age = 1
)

test_errors AS (
    SELECT model_name, batch_idx, w.step, is_whole, f.t2m - s.t2m AS dt, f.u10 - s.u10 AS du,
           f.v10 - s.v10 AS dv, f.msl - s.msl AS dp
    FROM start_steps w
    JOIN issued f USING (init_time, step)
    JOIN series s ON s.t_pos = init_pos + w.step AND s.latitude = f.latitude
         AND s.longitude = f.longitude
    WHERE split = 'test'
)

test_batches AS (
    SELECT batch_idx, step, windows, rmse_tuned, rmse_base, rmse AS rmse_persist, mae_tuned
    FROM persistence_batches
    LEFT JOIN (SELECT batch_idx, step,
                      sqrt(avg(du * du + dv * dv) FILTER (model_name = 'tuned')) AS rmse_tuned,
                      sqrt(avg(du * du + dv * dv) FILTER (model_name = 'base')) AS rmse_base,
                      avg(abs(du) + abs(dv)) FILTER (model_name = 'tuned') AS mae_tuned
               FROM test_errors WHERE isfinite(du) AND isfinite(dv) GROUP BY ALL)
                    USING (batch_idx, step)
    WHERE split = 'test'
)

targeted AS (
    SELECT f.*, later_times[step] AS valid_time
    FROM issued f
    JOIN (SELECT valid_time AS init_time,
                 list(valid_time) OVER (ORDER BY t_pos
                                        ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) AS later_times
          FROM times) USING (init_time)
    WHERE step BETWEEN 1 AND 12 AND isfinite(u10) AND isfinite(v10)
)

paired AS (
    SELECT f.model_name, f.init_time, f.step, f.latitude, f.longitude, o.valid_time, f.u10, f.v10,
           o.u10 AS observed_u, o.v10 AS observed_v, f.u10 - o.u10 AS du, f.v10 - o.v10 AS dv,
           du * du + dv * dv AS error, (s.u10 - o.u10) ^ 2 + (s.v10 - o.v10) ^ 2 AS persist_error
    FROM targeted f
    JOIN winds o ON o.valid_time = f.valid_time AND o.latitude = f.latitude
         AND o.longitude = f.longitude
    LEFT JOIN winds s ON s.valid_time = f.init_time AND s.latitude = f.latitude
         AND s.longitude = f.longitude
)

statics AS (
    SELECT round_even(latitude, 2) + 0 AS latitude, round_even(longitude, 2) + 0 AS longitude,
           max(static_id) AS static_id, arg_max(z, static_id) AS z, arg_max(lsm, static_id) AS lsm,
           count(*) AS copies, count(DISTINCT (z, lsm)) > 1 AS conflicting
    FROM static_points GROUP BY 1, 2
)

edition AS (
    SELECT round_even(latitudes[i], 2) + 0 AS latitude,
           round_even(longitudes[j], 2) + 0 AS longitude,
           heights[i][j] AS z, mask[i][j] AS lsm, grid_id
    FROM (SELECT *, generate_subscripts(longitudes, 1) AS j
          FROM (SELECT *, generate_subscripts(latitudes, 1) AS i
                FROM (SELECT grid_id, latitudes, longitudes, z AS heights,
                             coalesce(lsm, land_sea_mask) AS mask FROM static_grids)
                WHERE len(heights) = len(latitudes) AND len(mask) = len(latitudes)
                  AND len([1 FOR r IN heights || mask IF len(r) = len(longitudes)])
                      = 2 * len(latitudes)))
    WHERE latitude + longitude + z + lsm IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude
                               ORDER BY grid_id DESC, i DESC, j DESC) = 1
)

records AS (
    SELECT DISTINCT *, CASE WHEN strftime(try_cast(valid_time AS TIMESTAMP),
                                          '%Y-%m-%d %H:%M:%S') = valid_time
                             AND valid_time NOT LIKE '0000%' AND length(valid_time) = 19
                            THEN try_cast(valid_time AS TIMESTAMP) END AS moment
    FROM point_records
)

good_records AS (
    SELECT block_id, line_no, moment AS valid_time, round_even(latitude, 2) + 0 AS latitude,
           round_even(longitude, 2) + 0 AS longitude, t2m, u10, v10, msl, sp, d2m
    FROM records r WHERE moment IS NOT NULL AND r.latitude IS NOT NULL AND r.longitude IS NOT NULL
)

merged AS (
    SELECT valid_time, latitude, longitude, unnest(coalesce(d.six, s.six)),
           CASE WHEN s.six IS NULL THEN 'inserted' WHEN d.six IS NULL THEN 'kept'
                WHEN s.six IS NOT DISTINCT FROM d.six THEN 'unchanged' ELSE 'updated' END AS outcome
    FROM (SELECT valid_time, latitude, longitude, struct_pack(t2m, u10, v10, msl, sp, d2m) AS six
          FROM readings) s
    FULL JOIN (SELECT valid_time, latitude, longitude,
                      struct_pack(t2m, u10, v10, msl, sp, d2m) AS six
               FROM good_records
               QUALIFY row_number() OVER (PARTITION BY valid_time, latitude, longitude
                                          ORDER BY block_id DESC, line_no DESC) = 1) d
         USING (valid_time, latitude, longitude)
)

plans AS (
    SELECT *, split_part(printf('%.0e', learning_rate), 'e', 1) || 'e'
              || split_part(printf('%.0e', learning_rate), 'e', 2)::INT AS lr_label
    FROM run_plans
)

epoch_texts AS (
    SELECT experiment_id, parts[2] AS phase, parts[3][4:] AS lr_label, parts[4][7:]::INT AS epoch,
           string_split(lines[1], ',') AS names, string_split(nullif(lines[2], ''), ',') AS cells
    FROM (SELECT *, string_split(file_path, '/') AS parts,
                 regexp_split_to_array(csv_text, '\r?\n') AS lines
          FROM epoch_files
          WHERE regexp_full_match(file_path, 'training/[^/]+/lr_[^/]+/epoch_[0-9]+/metricas\.csv'))
    QUALIFY row_number() OVER (PARTITION BY experiment_id, phase, lr_label, epoch
                               ORDER BY file_id DESC) = 1
)

epochs AS (
    SELECT experiment_id, phase, lr_label, epoch, if(isfinite(a), a, NULL) AS train_loss,
           if(isfinite(b), b, NULL) AS val_loss, if(isfinite(c), c, NULL) AS val_rmse_step_1,
           row_number() OVER (PARTITION BY experiment_id, phase, lr_label ORDER BY epoch) AS turn
    FROM (SELECT *, try_cast(cells[list_position(names, 'train/loss')] AS DOUBLE) AS a,
                 try_cast(cells[list_position(names, 'val/loss')] AS DOUBLE) AS b,
                 try_cast(cells[list_position(names, 'val/rmse_step_1')] AS DOUBLE) AS c
          FROM epoch_texts)
)

best_epochs AS (
    SELECT * FROM epochs WHERE val_loss IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY experiment_id, phase, lr_label
                               ORDER BY val_loss, epoch) = 1
)

listed AS (
    SELECT *, regexp_extract(file_path, '^(.*)/', 1) AS folder,
           string_split(file_path, '/')[-1] AS name
    FROM checkpoint_files
    QUALIFY row_number() OVER (PARTITION BY experiment_id, file_path ORDER BY file_id DESC) = 1
)

run_files AS (
    SELECT p.run_id, p.phase, l.*,
           bool_or(name = 'completed.txt') OVER (PARTITION BY run_id) AS finished
    FROM plans p
    JOIN listed l ON l.experiment_id = p.experiment_id
                 AND l.folder = 'checkpoints/' || phase || '/lr_' || lr_label
)

results AS (
    SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS lines
    FROM result_files WHERE regexp_full_match(file_path, 'results/[^/]*\.csv')
)

result_values AS (
    SELECT file_id, experiment_id, step::INT AS step, score,
           if(isfinite(value), value, NULL) AS value
    FROM (SELECT *, cells[list_position(names, 'step')] AS step,
                 try_cast(cells[list_position(names, score)] AS DOUBLE) AS value
          FROM (SELECT *, unnest(['rmse_tuned', 'rmse_base', 'rmse_persist', 'mae_tuned']) AS score
                FROM (SELECT file_id, experiment_id, string_split(lines[1], ',') AS names,
                             string_split(unnest(lines), ',') AS cells FROM results)))
    WHERE regexp_full_match(step, '[+-]?[0-9]+')
)

result_means AS (
    SELECT file_id, step, experiment_id,
           avg(value) FILTER (score = 'rmse_tuned') AS rmse_tuned,
           avg(value) FILTER (score = 'rmse_base') AS rmse_base,
           avg(value) FILTER (score = 'rmse_persist') AS rmse_persist,
           avg(value) FILTER (score = 'mae_tuned') AS mae_tuned
    FROM result_values GROUP BY ALL
)
