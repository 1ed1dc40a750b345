SELECT split, step, avg(rmse) AS rmse, avg(mae) AS mae FROM climatology_batches GROUP BY split, step
