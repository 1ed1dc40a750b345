SELECT r.*, epoch AS best_epoch, val_loss AS best_val_loss, val_rmse_step_1
FROM (SELECT experiment_id, phase, lr_label, count(*) AS logged_epochs, max(epoch) AS last_epoch
      FROM epochs GROUP BY ALL) r
LEFT JOIN best_epochs USING (experiment_id, phase, lr_label)
