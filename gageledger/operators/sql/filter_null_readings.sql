SELECT src_file, checkpoint, reading_number, count(*) AS measurements, count(*) FILTER (value = 0) AS zeros
FROM valid_readings
GROUP BY ALL
