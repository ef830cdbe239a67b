SELECT * EXCLUDE (id, created_on, sampleperiod) FROM current_readings
