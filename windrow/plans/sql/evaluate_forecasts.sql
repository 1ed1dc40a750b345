SELECT *, 100 * (rmse_persist - rmse_tuned) / nullif(rmse_persist, 0) AS skill_vs_persist,
       100 * (rmse_base - rmse_tuned) / nullif(rmse_base, 0) AS skill_vs_base
FROM (SELECT step, avg(rmse_tuned) AS rmse_tuned, avg(rmse_base) AS rmse_base,
             avg(rmse_persist) AS rmse_persist, avg(mae_tuned) AS mae_tuned
      FROM test_batches GROUP BY step)
