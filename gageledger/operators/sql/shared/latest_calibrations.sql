-- Each gage's latest calibration.
SELECT * FROM calibrations
QUALIFY row_number() OVER (PARTITION BY gage_id ORDER BY date_calibrated DESC, id DESC) = 1
