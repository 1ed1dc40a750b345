WITH RECURSIVE logged AS (
    SELECT * FROM plans JOIN epochs USING (experiment_id, phase, lr_label)
), walk AS (
    SELECT DISTINCT run_id, 0::BIGINT AS turn, NULL::INT AS epoch, NULL::INT AS best_epoch,
           'inf'::DOUBLE AS best, 0 AS waited
    FROM logged
    UNION ALL
    SELECT e.run_id, e.turn, e.epoch, if(best - val_loss > min_delta, e.epoch, best_epoch),
           if(best - val_loss > min_delta, val_loss, best),
           if(best - val_loss > min_delta, 0, waited + 1)
    FROM walk w JOIN logged e ON e.run_id = w.run_id AND e.turn = w.turn + 1
    WHERE waited < 15
)
SELECT run_id, best_epoch, if(isfinite(best), best, NULL) AS best_val_loss,
       if(waited = 15, epoch, NULL) AS stop_epoch, turns - turn AS wasted_epochs
FROM walk JOIN (SELECT run_id, count(*) AS turns FROM logged GROUP BY run_id) USING (run_id)
QUALIFY turn = max(turn) OVER (PARTITION BY run_id)
