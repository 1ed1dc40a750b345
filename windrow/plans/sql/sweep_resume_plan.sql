WITH saved AS (
    SELECT *, try_cast(string_split(name[:-6], '-')[-1] AS DOUBLE) AS loss FROM run_files
    WHERE name LIKE '%.ckpt'
), kept AS (
    SELECT run_id, if(bool_and(coalesce(isfinite(loss), false)),
                      first(file_path ORDER BY loss, file_path),
                      first(file_path ORDER BY modified_at DESC, file_path)) AS best_path
    FROM saved WHERE finished AND file_path NOT LIKE '%last%' GROUP BY run_id
), newest AS (
    SELECT run_id, first(file_path ORDER BY name = 'last.ckpt' DESC, modified_at DESC,
                         file_path) AS last_path
    FROM saved GROUP BY run_id
)
SELECT run_id, experiment_id, lr_label,
       CASE WHEN run_id IN (SELECT run_id FROM run_files WHERE finished) THEN 'skip'
            WHEN last_path IS NOT NULL THEN 'resume' ELSE 'start' END AS next_action,
       coalesce(best_path, last_path) AS checkpoint_path
FROM plans LEFT JOIN kept USING (run_id) LEFT JOIN newest USING (run_id)
