SELECT record_id, nominal, position FROM trial_lines
