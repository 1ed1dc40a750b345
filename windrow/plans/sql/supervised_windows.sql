SELECT split, window_idx, latitude, longitude, init_time, past_state, now_state,
       t2m_targets, u10_targets, v10_targets, msl_targets
FROM starts
JOIN (SELECT latitude, longitude, t_pos, lag([t2m, u10, v10, msl], 24) OVER along AS past_state,
             [t2m, u10, v10, msl] AS now_state, list(t2m) OVER ahead AS t2m_targets,
             list(u10) OVER ahead AS u10_targets, list(v10) OVER ahead AS v10_targets,
             list(msl) OVER ahead AS msl_targets
      FROM series
      WINDOW along AS (PARTITION BY latitude, longitude ORDER BY t_pos),
             ahead AS (PARTITION BY latitude, longitude ORDER BY t_pos ROWS BETWEEN 1 FOLLOWING
                       AND 12 FOLLOWING))
  ON t_pos = init_pos
