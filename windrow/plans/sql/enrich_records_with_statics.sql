SELECT r.*, z, lsm FROM good_records r LEFT JOIN statics USING (latitude, longitude)
