SELECT latitude, longitude, static_id, z, lsm, z::FLOAT / 9.80665::FLOAT AS elevacion_m, copies,
       conflicting
FROM statics
