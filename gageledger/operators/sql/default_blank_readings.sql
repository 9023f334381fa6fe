SELECT text, count(*) AS readings, value FROM payload_readings GROUP BY text, value
