SELECT * FROM edition
