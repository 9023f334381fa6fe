SELECT * FROM pivoted_readings
