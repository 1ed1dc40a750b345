SELECT run_id, epoch, metric, experiment_id,
       printf('training/%s/lr_%s/epoch_%02d', phase, lr_label, epoch) AS folder,
       if(metric LIKE 'val/%', sum(metric_value * batch_rows) / nullif(sum(batch_rows), 0),
          arg_max(metric_value, batch_idx)) AS metric_value,
       count(*) AS batches
FROM (SELECT * FROM batch_logs
      QUALIFY row_number() OVER (PARTITION BY run_id, epoch, batch_idx, metric
                                 ORDER BY log_id DESC) = 1) b
JOIN plans USING (run_id)
WHERE b.metric_value IS NOT NULL AND (metric LIKE 'train/%' OR metric LIKE 'val/%')
GROUP BY 1, 2, 3, 4, 5
