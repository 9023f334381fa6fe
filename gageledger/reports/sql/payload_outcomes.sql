SELECT seq, coalesce(reason, 'accepted') AS outcome, serial_number, kept_events, dropped_events FROM judged_payloads
