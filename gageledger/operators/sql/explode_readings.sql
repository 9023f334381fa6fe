SELECT seq, event_number, checkpoint, reading_number, value
FROM judged_payloads JOIN payload_readings USING (seq)
WHERE reason IS NULL AND kept
