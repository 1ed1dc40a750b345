SELECT * FROM test_batches
