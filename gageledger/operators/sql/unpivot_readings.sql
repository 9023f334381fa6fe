SELECT * EXCLUDE (gage_type) FROM valid_readings
