SELECT seq, event_number, serial_number, attributes.*, sn_gage_used_to_cal,
    checkpoint_a_value, checkpoint_b_value, checkpoint_c_value, date_calibrated, calibrated_by, status, notes
FROM judged_payloads JOIN payload_events USING (seq)
WHERE reason IS NULL AND kept
