SELECT run_id, epoch, train_loss, val_loss,
       min(val_loss) OVER (PARTITION BY run_id ORDER BY epoch) AS best_so_far,
       if(max_epochs > 0, 1e-6 + (learning_rate - 1e-6) * (1 + cos(pi() * epoch / max_epochs)) / 2,
          NULL)
           AS scheduled_rate
FROM plans JOIN epochs USING (experiment_id, phase, lr_label)
