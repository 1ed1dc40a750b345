WITH phases AS (
    SELECT experiment_id, phase, min(run_id) AS first_run FROM run_plans GROUP BY ALL
), offers AS (
    SELECT *, try_cast(regexp_extract(name, '^model-[0-9]+-([0-9]+\.[0-9]+)\.ckpt$',
                                      1) AS DOUBLE) AS loss
    FROM run_files JOIN phases USING (experiment_id, phase) WHERE finished AND loss IS NOT NULL
)
SELECT p.experiment_id, p.phase, o.phase AS from_phase, run_id AS from_run_id,
       file_path AS checkpoint_path, loss
FROM phases p LEFT JOIN offers o ON o.experiment_id = p.experiment_id AND o.first_run < p.first_run
QUALIFY row_number() OVER (
    PARTITION BY p.experiment_id, p.phase ORDER BY o.first_run DESC, loss, run_id, file_path) = 1
