SELECT split, step, count(*) AS batches, avg(rmse) AS rmse, avg(mae) AS mae
FROM persistence_batches GROUP BY split, step
