SELECT seq, event_number, raw_date, date_calibrated FROM payload_events
