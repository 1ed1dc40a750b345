SELECT experiment_id, phase, run_id, lr_label, epoch AS best_epoch, val_loss AS best_val_loss,
       count(*) OVER (PARTITION BY experiment_id, phase) AS competitors,
       lead(val_loss) OVER ranking AS runner_up_loss
FROM plans JOIN best_epochs USING (experiment_id, phase, lr_label)
WINDOW ranking AS (PARTITION BY experiment_id, phase ORDER BY val_loss, run_id)
QUALIFY row_number() OVER ranking = 1
