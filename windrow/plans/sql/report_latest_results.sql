SELECT *, min(least(skill_vs_persist,
                    skill_vs_base)) OVER (PARTITION BY experiment_id) - 10 AS axis_min,
       max(greatest(skill_vs_persist,
                    skill_vs_base)) OVER (PARTITION BY experiment_id) + 10 AS axis_max
FROM (SELECT experiment_id, step, file_id, step || 'h' AS horizon, rmse_tuned, rmse_base,
             rmse_persist, mae_tuned,
             100 * (rmse_persist - rmse_tuned) / nullif(rmse_persist, 0) AS skill_vs_persist,
             100 * (rmse_base - rmse_tuned) / nullif(rmse_base, 0) AS skill_vs_base
      FROM result_means
      WHERE file_id IN (SELECT last(file_id ORDER BY modified_at, file_id) FROM results
                        GROUP BY experiment_id))
