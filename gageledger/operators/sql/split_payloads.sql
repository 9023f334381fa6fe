SELECT seq, reason IS NULL AS accepted, reason FROM judged_payloads
