SELECT *, 100 * (1 - rmse_tuned / nullif(rmse_baseline, 0)) AS skill
FROM (SELECT step, unnest(['persistence', 'climatology', 'base']) AS baseline,
             avg(rmse_tuned) AS rmse_tuned,
             unnest([avg(rmse_persist), avg(c.rmse), avg(rmse_base)]) AS rmse_baseline
      FROM test_batches JOIN climatology_batches c USING (batch_idx, step)
      WHERE c.split = 'test' GROUP BY step)
