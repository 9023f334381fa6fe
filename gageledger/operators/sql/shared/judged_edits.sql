-- Each reading edit once, whether it is accepted, and whether it wins its key.
WITH cleaned AS (
    SELECT DISTINCT edit_id, calibration_id, trimmed(checkpoint) AS checkpoint, reading_number,
        value AS raw_value, reading(value) AS value,
        calibration_id IS NULL OR calibration_id IN (SELECT id FROM calibrations) AS linked
    FROM measurement_edits
), checked AS (
    SELECT *,
        coalesce(linked AND length(checkpoint) <= 1 AND reading_number IS NOT NULL AND value IS NOT NULL, false)
            AS accepted
    FROM cleaned
)
SELECT *,
    accepted AND (calibration_id IS NULL OR edit_id = max(edit_id) OVER rivals) AS wins,
    if(calibration_id IS NULL, 1, count(*) OVER rivals) AS edits
FROM checked
WINDOW rivals AS (PARTITION BY accepted, calibration_id, checkpoint, reading_number)
