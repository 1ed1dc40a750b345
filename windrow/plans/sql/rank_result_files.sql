SELECT *, row_number() OVER (PARTITION BY step ORDER BY round(skill, 6) DESC,
                             file_id) AS overall_place,
       row_number() OVER (PARTITION BY step, experiment_id ORDER BY round(skill, 6) DESC, file_id)
           AS experiment_place
FROM (SELECT file_id, step, experiment_id, rmse_tuned, rmse_persist,
             100 * (rmse_persist - rmse_tuned) / rmse_persist AS skill
      FROM result_means WHERE rmse_tuned IS NOT NULL AND rmse_persist <> 0)
