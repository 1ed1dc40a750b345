WITH RECURSIVE walk AS (
    SELECT DISTINCT experiment_id, phase, lr_label, 0::BIGINT AS turn,
           CASE phase WHEN 'fase1' THEN 1e-4 WHEN 'fase2' THEN 1e-2 WHEN 'fase3' THEN 1e-1
                      ELSE 0 END AS min_delta,
           NULL::INT AS best_epoch, 'inf'::DOUBLE AS best, 0 AS waited
    FROM epochs
    UNION ALL
    SELECT experiment_id, phase, lr_label, e.turn, min_delta,
           if(best - val_loss > min_delta, epoch, best_epoch),
           if(best - val_loss > min_delta, val_loss, best),
           if(best - val_loss > min_delta, 0, waited + 1)
    FROM walk w JOIN epochs e USING (experiment_id, phase, lr_label)
    WHERE e.turn = w.turn + 1 AND waited < 15
)
SELECT experiment_id, phase, lr_label, best_epoch, if(isfinite(best), best, NULL) AS best_val_loss,
       waited, waited = 15 AS should_stop
FROM walk QUALIFY turn = max(turn) OVER (PARTITION BY experiment_id, phase, lr_label)
