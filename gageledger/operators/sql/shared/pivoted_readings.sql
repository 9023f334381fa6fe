-- The nine readings of each calibration id.
SELECT calibration_id,
    max(value) FILTER (checkpoint = 'A' AND reading_number = 1) AS a1,
    max(value) FILTER (checkpoint = 'A' AND reading_number = 2) AS a2,
    max(value) FILTER (checkpoint = 'A' AND reading_number = 3) AS a3,
    max(value) FILTER (checkpoint = 'B' AND reading_number = 1) AS b1,
    max(value) FILTER (checkpoint = 'B' AND reading_number = 2) AS b2,
    max(value) FILTER (checkpoint = 'B' AND reading_number = 3) AS b3,
    max(value) FILTER (checkpoint = 'C' AND reading_number = 1) AS c1,
    max(value) FILTER (checkpoint = 'C' AND reading_number = 2) AS c2,
    max(value) FILTER (checkpoint = 'C' AND reading_number = 3) AS c3
FROM calibration_measurements
GROUP BY calibration_id
