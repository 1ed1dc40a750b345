SELECT experiment_id, phase, lr_label, epoch, parts.stage AS stage, parts.metric AS metric,
       ('0' || parts.step)::INT AS step, try_cast(cells[i] AS DOUBLE) AS metric_value
FROM (SELECT *, generate_subscripts(names, 1) AS i,
             regexp_extract(unnest(names), '^(train|val)/(.+?)(?:_step_([0-9]+))?$',
                            ['stage', 'metric', 'step']) AS parts
      FROM epoch_texts WHERE cells IS NOT NULL)
WHERE stage <> ''
QUALIFY row_number() OVER (PARTITION BY experiment_id, phase, lr_label, epoch, stage, metric, step
                           ORDER BY i) = 1
