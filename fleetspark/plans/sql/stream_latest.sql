SELECT * EXCLUDE (sampleperiod) FROM current_readings
