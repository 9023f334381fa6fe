SELECT c.id AS calibration_id, gage_id, g.* EXCLUDE (id, created_at), c.* EXCLUDE (id, gage_id, created_at)
FROM calibrations c JOIN gages g ON g.id = c.gage_id
