SELECT seq, serial_number, kept_events, dropped_events FROM judged_payloads WHERE kept_events > 0
