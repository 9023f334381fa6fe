SELECT * FROM trial_lines
