SELECT row_number() OVER (ORDER BY date_calibrated DESC, calibration_id)::INT AS position, * EXCLUDE (gage_id)
FROM summary_rows
QUALIFY position <= 100
